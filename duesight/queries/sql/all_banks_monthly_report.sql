-- uses: all_attempts
WITH cohorts AS (
    SELECT bankmstid, date_trunc('month', inserted_date)::DATE AS month_start, loanmstid,
           disbursementid
    FROM rawfile JOIN loanmst USING (bankmstid, disbursementid)
    WHERE inserted_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bankmstid, month_start, disbursementid
                               ORDER BY isactive DESC NULLS FIRST, loanmstid DESC) = 1
), contacted AS (
    SELECT bankmstid, date_trunc('month', createddate)::DATE AS month_start, loanmstid,
           sum(tries) FILTER (channel <> 'WhatsApp') AS dials,
           count(*) FILTER (channel <> 'WhatsApp' AND connected) AS answered,
           count(*) FILTER (channel = 'WhatsApp') AS sent, max(createddate)::DATE AS last_day
    FROM all_attempts GROUP BY ALL
), paid AS (
    SELECT bankmstid, date_trunc('month', collecteddate)::DATE AS month_start, loanmstid,
           sum(collectedamt) AS amount
    FROM payments GROUP BY ALL
)
SELECT cohorts.*, coalesce(dials, 0)::BIGINT AS total_calls,
       coalesce(answered, 0) AS total_calls_connected, coalesce(sent, 0) AS chat_attempts,
       last_day AS last_attempt_date, coalesce(amount, 0)::DECIMAL(28,2) AS collected
FROM cohorts
LEFT JOIN contacted USING (bankmstid, month_start, loanmstid)
LEFT JOIN paid USING (bankmstid, month_start, loanmstid)
