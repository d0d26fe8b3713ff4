-- uses: all_attempts cohort
SELECT channel, loanmstid, queue_id, createddate, disbursementid,
       CASE WHEN loanmstid IS NULL THEN 'no_loan_id'
            WHEN loanmstid NOT IN (SELECT loanmstid FROM loanmst) THEN 'unknown_loan'
            WHEN disbursementid IS NULL THEN 'outside_cohort' ELSE 'linked' END AS link_status
FROM all_attempts LEFT JOIN cohort USING (loanmstid)
WHERE bankmstid = 53 AND createddate::DATE BETWEEN {start} AND {end}
