-- uses: cohort_attempts cohort_lines
SELECT loanmstid, queue_id AS whatsappqueueid, createddate,
       reply IS NOT NULL AS received_after_send, reply AS first_reply_time
FROM (SELECT *, (SELECT min(messagedate) FROM cohort_lines l
                 WHERE l.loanmstid = a.loanmstid AND messagedate > createddate) AS reply
      FROM cohort_attempts a WHERE channel = 'WhatsApp')
