-- uses: mid_month_report full_report
SELECT disbursementid,
       CASE WHEN o.disbursementid IS NULL THEN 'added' WHEN n.disbursementid IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       o.loanclassification AS old_loanclassification, n.loanclassification AS new_loanclassification,
       o.best_disposition AS old_best_disposition, n.best_disposition AS new_best_disposition,
       o.total_attempts AS old_total_attempts, n.total_attempts AS new_total_attempts,
       o.total_collected AS old_total_collected, n.total_collected AS new_total_collected
FROM mid_month_report o FULL JOIN full_report n USING (disbursementid)
WHERE o.loanclassification IS DISTINCT FROM n.loanclassification
   OR o.best_disposition IS DISTINCT FROM n.best_disposition
   OR o.total_attempts IS DISTINCT FROM n.total_attempts
   OR o.total_collected IS DISTINCT FROM n.total_collected
