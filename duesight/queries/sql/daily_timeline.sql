-- uses: report_accounts daily_dispositions
SELECT loanmstid, disbursementid, coalesce(COLUMNS('^day_.*'), '') AS "\0"
FROM (PIVOT (SELECT loanmstid, disbursementid, disposition,
                    lower(strftime(call_date, 'day_%d_%b_%y')) AS day
             FROM report_accounts LEFT JOIN daily_dispositions USING (loanmstid))
      ON day IN ({days}) USING max(disposition))
