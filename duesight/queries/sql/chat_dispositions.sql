-- uses: classified_messages
SELECT loanmstid, queue_id AS whatsappqueueid, createddate, connected_flag, disposition, rank_val,
       category
FROM classified_messages WHERE NOT heeds_responses
