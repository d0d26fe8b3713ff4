-- uses: cohort_lines
SELECT loanmstid, string_agg(content, ' | ' ORDER BY messagedate, content) AS all_messages,
       count(*) AS line_count
FROM cohort_lines GROUP BY loanmstid
