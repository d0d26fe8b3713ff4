-- uses: classified_attempts
SELECT loanmstid, channel, if(channel = 'WhatsApp', NULL, queue_id) AS source_queue_id, createddate,
       attempt_date, disposition, rank_val, category, connected_flag,
       if(channel = 'WhatsApp', 2, 1) AS source_priority, is_ptp_source, source_text
FROM classified_attempts
