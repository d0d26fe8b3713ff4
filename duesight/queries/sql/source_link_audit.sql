WITH audited_responses AS (
    SELECT 'responses' AS table_name, r.loanmstid, r.bankmstid, responsedatetime AS row_time,
           voicebotqueueid, whatsappqueueid, status, NULL::VARCHAR AS disbursementid,
           NULL::DECIMAL(18,2) AS collectedamt,
           CASE WHEN l.loanmstid IS NULL THEN 'no_loan'
                WHEN coalesce(r.bankmstid <> l.bankmstid, true) THEN 'other_bank'
                WHEN voicebotqueueid IS NULL AND whatsappqueueid IS NULL THEN 'no_queue_id'
                WHEN voicebotqueueid IS NOT NULL AND called IS NULL
                     OR whatsappqueueid IS NOT NULL AND messaged IS NULL THEN 'unknown_queue_id'
                WHEN NOT list_contains(called, r.loanmstid) OR NOT list_contains(messaged, r.loanmstid)
                THEN 'other_loan' END AS fault,
           list_distinct(list_concat(called, messaged)) AS candidates
    FROM responses r LEFT JOIN loanmst l ON l.loanmstid = r.loanmstid
    LEFT JOIN (SELECT voicebotqueueid, list_distinct(list(loanmstid)) AS called
               FROM voicebot_history GROUP BY 1) USING (voicebotqueueid)
    LEFT JOIN (SELECT whatsappqueueid, list_distinct(list(loanmstid)) AS messaged
               FROM whatsapp_history GROUP BY 1) USING (whatsappqueueid)
), audited_payments AS (
    SELECT 'payments' AS table_name, p.* EXCLUDE (collecteddate), collecteddate AS row_time,
           CASE WHEN l.loanmstid IS NULL THEN 'no_loan'
                WHEN coalesce(p.bankmstid <> l.bankmstid, true) THEN 'other_bank'
                WHEN coalesce(p.disbursementid <> l.disbursementid, true) THEN 'other_account' END AS fault,
           (SELECT list(c.loanmstid) FROM loanmst c
            WHERE c.bankmstid = p.bankmstid AND c.disbursementid = p.disbursementid) AS candidates
    FROM payments p LEFT JOIN loanmst l ON l.loanmstid = p.loanmstid
)
SELECT * EXCLUDE (candidates), CASE WHEN len(candidates) = 1 THEN candidates[1] END AS proposed_loanmstid
FROM (FROM audited_responses UNION ALL BY NAME FROM audited_payments) WHERE fault IS NOT NULL
