-- uses: cohort_attempts chat_response_flags
SELECT loanmstid, count(*) AS chat_attempts,
       count(*) FILTER (isread OR has_paid IS NOT NULL OR isdelivered) AS chat_delivered_count,
       count(*) FILTER (isread OR has_paid IS NOT NULL) AS chat_read_count,
       chat_read_count AS chat_connected_count
FROM cohort_attempts LEFT JOIN chat_response_flags ON whatsappqueueid = queue_id
WHERE channel = 'WhatsApp'
GROUP BY loanmstid
