-- uses: cohort
SELECT * FROM loanmst WHERE bankmstid = 53 AND disbursementid IN (SELECT disbursementid FROM cohort)
