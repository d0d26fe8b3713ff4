-- uses: report_accounts latest_call latest_connected_call latest_blast representative_chat
-- uses: chat_funnel chat_transcript latest_responses promise_counts connection_flags
-- uses: last_connection connected_call_durations best_disposition latest_disposition
-- uses: latest_channel_disposition prior_best_disposition account_payments
SELECT * EXCLUDE (bankmstid, createddate, blast_duration, blast_conclusion, line_count, best_rank,
                  best_connected_flag, prior_rank, voice_response_time, chat_response_time,
                  last_response_time, last_response_status, last_response_promise,
                  last_response_voice_queue_id)
         REPLACE (if(regexp_matches(lower(call_code), 'failed|congestion'), 'NO ANSWER', call_code)
                      AS call_code,
                  if(last_connected_channel IN ('VoiceBot', 'Blaster'), last_call_duration, NULL)
                      AS last_call_duration),
       greatest(voice_date, blast_date) AS calling_date
FROM report_accounts
LEFT JOIN latest_call USING (loanmstid)
LEFT JOIN latest_connected_call USING (loanmstid)
LEFT JOIN latest_blast USING (loanmstid)
LEFT JOIN representative_chat USING (loanmstid)
LEFT JOIN chat_funnel USING (loanmstid)
LEFT JOIN chat_transcript USING (loanmstid)
LEFT JOIN latest_responses USING (loanmstid)
LEFT JOIN promise_counts USING (loanmstid)
LEFT JOIN connection_flags USING (loanmstid)
LEFT JOIN last_connection USING (loanmstid)
LEFT JOIN connected_call_durations USING (loanmstid)
LEFT JOIN best_disposition USING (loanmstid)
LEFT JOIN latest_disposition USING (loanmstid)
LEFT JOIN latest_channel_disposition USING (loanmstid)
LEFT JOIN prior_best_disposition USING (loanmstid)
LEFT JOIN account_payments USING (disbursementid)
