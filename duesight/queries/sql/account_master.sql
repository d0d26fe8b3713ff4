-- uses: full_master
SELECT loanmstid, disbursementid, mobileno, loan_status, dnd_flag, overdueamount, voice_date,
       blast_date, calling_date, chat_date, voice_attempts, blast_attempts, chat_attempts,
       call_code, blast_code, chat_label, voice_response_status, chat_response_queue_id,
       last_collected_amount, total_collected, all_messages, conclusion, voice_connected_latest,
       voice_not_connected_latest, call_promise_time, blast_connected_latest, chat_isdelivered,
       chat_isread, attempted, any_connected, best_disposition, voice_latest_disposition,
       chat_latest_disposition, prior_disposition, latest_disposition, last_connected_date,
       last_connected_channel, voice_ptp_count, chat_ptp_count, last_call_duration,
       max_call_duration
FROM full_master
