-- uses: cohort per_loan_rows
WITH tested AS (
    SELECT *, 1 AS loaded, loanmstid IN (SELECT loanmstid FROM cohort) AS in_cohort FROM per_loan_rows
), counts AS (
    SELECT table_name, [count(loaded), count(*) FILTER (in_bank),
                        count(*) FILTER (in_bank AND in_period),
                        count(*) FILTER (in_bank AND in_period AND in_cohort),
                        count(*) FILTER (in_bank AND in_period AND in_cohort AND eligible)] AS kept
    FROM (SELECT unnest(['voicebot_history', 'whatsapp_history', 'blaster_history', 'payments'])
                     AS table_name)
    LEFT JOIN tested USING (table_name)
    GROUP BY table_name
)
SELECT table_name, step_no, ['loaded', 'bank', 'period', 'cohort', 'eligible'][step_no] AS step_name,
       kept[step_no] AS rows_left, kept[greatest(step_no - 1, 1)] - kept[step_no] AS rows_dropped
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step_no FROM counts)
