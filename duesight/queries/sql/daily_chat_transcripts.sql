-- uses: cohort_lines
SELECT loanmstid, messagedate::DATE AS reply_date,
       string_agg(content, ' | ' ORDER BY messagedate, content) AS messages, count(*) AS line_count
FROM cohort_lines GROUP BY loanmstid, reply_date
