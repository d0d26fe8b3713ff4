-- uses: all_attempts
WITH days AS (
    SELECT loanmstid, createddate::DATE AS day, bool_or(connected) AS reached, sum(tries) AS tries
    FROM all_attempts
    WHERE channel <> 'WhatsApp' AND loanmstid IS NOT NULL AND createddate IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *, max(day) OVER (PARTITION BY loanmstid) AS final_day,
           row_number() OVER (PARTITION BY loanmstid ORDER BY day)
           - row_number() OVER (PARTITION BY loanmstid, reached ORDER BY day) AS run
    FROM days
)
SELECT loanmstid, min(day) AS first_date, max(day) AS last_date, count(*) AS calling_days,
       sum(tries)::BIGINT AS tries, max(day) = max(final_day) AS still_open
FROM runs WHERE NOT reached GROUP BY loanmstid, run
