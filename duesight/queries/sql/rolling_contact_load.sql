-- uses: all_attempts
SELECT *,
       sum(tries) OVER (loan RANGE INTERVAL '23:59:59.999999' PRECEDING)::BIGINT AS tries_24h,
       sum(tries) OVER (loan RANGE INTERVAL '167:59:59.999999' PRECEDING)::BIGINT AS tries_7d,
       lag(createddate) OVER loan AS previous_time
FROM (SELECT loanmstid, createddate, sum(tries)::BIGINT AS tries FROM all_attempts
      WHERE loanmstid IS NOT NULL AND createddate IS NOT NULL GROUP BY ALL)
WINDOW loan AS (PARTITION BY loanmstid ORDER BY createddate)
