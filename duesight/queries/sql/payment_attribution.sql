-- uses: all_attempts
SELECT p.* EXCLUDE (payment_no), channel, queue_id, createddate AS contact_time
FROM (SELECT *, row_number() OVER () AS payment_no FROM payments) p
LEFT JOIN (SELECT * FROM all_attempts WHERE connected) a
       ON a.loanmstid = p.loanmstid AND createddate <= collecteddate
QUALIFY row_number() OVER (PARTITION BY payment_no
                           ORDER BY createddate DESC, channel_no, queue_id DESC) = 1
