-- uses: cohort all_attempts
SELECT *, createddate::DATE AS attempt_date
FROM all_attempts
WHERE bankmstid = 53 AND createddate::DATE BETWEEN {start} AND {end}
  AND loanmstid IN (SELECT loanmstid FROM cohort)
