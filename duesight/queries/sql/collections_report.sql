-- uses: full_report
SELECT disbursementid, customername, mobileno, branchcode, loanclassification, dnd, overdueamount,
       emiamount, total_attempts, total_connected, attempted, any_connected, total_ptp,
       last_connected_date, last_call_duration, max_call_duration, best_disposition, ptp_type,
       best_category, best_date, best_ptp_date, best_source_text, latest_disposition, calling_date,
       voice_attempts, voice_cn_nc, prior_disposition, voice_ptp_date, blast_attempts,
       blast_latest_dp, chat_attempts, chat_read_count, chat_read_flag, chat_ptp_date, all_messages,
       last_collected_amount, total_collected, day_01_jun_26, day_30_jun_26, collection_ge_emi,
       resolve_pos
FROM full_report
