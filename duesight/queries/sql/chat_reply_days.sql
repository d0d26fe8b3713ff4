-- uses: cohort_lines
SELECT DISTINCT loanmstid, messagedate::DATE AS reply_date FROM cohort_lines
