-- uses: base_accounts cohort_attempts cohort_payments
SELECT branchcode,
       row_number() OVER (PARTITION BY branchcode ORDER BY overdueamount DESC, disbursementid)::INT
           AS list_no,
       disbursementid, loanmstid, overdueamount,
       (SELECT count(*) FROM cohort_attempts a WHERE a.loanmstid = b.loanmstid) AS attempt_rows
FROM base_accounts b
WHERE loan_status = 'Active' AND dnd_flag = 0 AND overdueamount > 0
  AND loanmstid NOT IN (SELECT loanmstid FROM cohort_attempts WHERE connected)
  AND loanmstid NOT IN (SELECT loanmstid FROM cohort_payments WHERE collectedamt > 0)
QUALIFY list_no <= 20
