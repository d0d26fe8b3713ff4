-- uses: cohort per_loan_rows
WITH names AS (
    SELECT unnest(['voicebot_history', 'whatsapp_history', 'blaster_history', 'responses',
                   'whatsapp_messages', 'payments']) AS table_name
), joined AS (
    SELECT table_name, loanmstid, count(*) AS listed, count(in_bank) AS matches
    FROM (SELECT * FROM names, cohort)
    LEFT JOIN (SELECT * FROM per_loan_rows WHERE in_bank AND in_period) USING (table_name, loanmstid)
    GROUP BY ALL
)
SELECT table_name, count(loanmstid) AS rows_before, coalesce(sum(listed), 0)::BIGINT AS rows_after,
       count(*) FILTER (matches = 0) AS unmatched_loans,
       count(*) FILTER (matches > 1) AS fanned_out_loans, coalesce(max(matches), 0) AS max_matches,
       rows_after = rows_before AS passed
FROM names LEFT JOIN joined USING (table_name)
GROUP BY table_name
