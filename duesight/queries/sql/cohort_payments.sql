-- uses: cohort
SELECT * FROM payments
WHERE bankmstid = 53 AND collecteddate::DATE BETWEEN {start} AND {end}
  AND loanmstid IN (SELECT loanmstid FROM cohort)
