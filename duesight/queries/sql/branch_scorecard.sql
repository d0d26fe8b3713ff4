-- uses: report_accounts connection_flags payment_resolution
SELECT CASE grouping(branchcode, loanclassification) WHEN 0 THEN 'branch_pool' WHEN 1 THEN 'branch'
            ELSE 'total' END AS grain,
       branchcode, loanclassification, count(*) AS accounts, count(attempted) AS attempted_accounts,
       count(*) FILTER (any_connected = 1) AS connected_accounts,
       sum(overdueamount)::DECIMAL(28,2) AS overdue_total,
       sum(coalesce(total_collected, 0))::DECIMAL(28,2) AS collected_total,
       sum(resolve_pos)::DECIMAL(28,2) AS resolved_total,
       connected_accounts / nullif(attempted_accounts, 0) AS reach_rate
FROM report_accounts
LEFT JOIN connection_flags USING (loanmstid)
JOIN payment_resolution USING (disbursementid)
GROUP BY ROLLUP (branchcode, loanclassification)
HAVING count(*) > 0
