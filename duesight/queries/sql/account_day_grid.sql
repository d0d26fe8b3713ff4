-- uses: cohort cohort_attempts chat_reply_days cohort_payments
WITH grid AS (
    SELECT loanmstid, unnest(generate_series({start}, {end}, INTERVAL 1 DAY))::DATE AS grid_date
    FROM cohort
), contacted AS (
    SELECT loanmstid, attempt_date AS grid_date, count(*) FILTER (channel = 'VoiceBot') AS voice,
           count(*) FILTER (channel = 'WhatsApp') AS chat, count(*) FILTER (channel = 'Blaster') AS blast
    FROM cohort_attempts GROUP BY ALL
), paid AS (
    SELECT loanmstid, collecteddate::DATE AS grid_date, sum(collectedamt) AS amount
    FROM cohort_payments GROUP BY ALL
)
SELECT loanmstid, grid_date, coalesce(voice, 0) AS voice_rows, coalesce(chat, 0) AS chat_rows,
       coalesce(blast, 0) AS blast_rows,
       EXISTS (SELECT 1 FROM chat_reply_days r
               WHERE r.loanmstid = grid.loanmstid AND reply_date = grid.grid_date) AS replied,
       coalesce(amount, 0)::DECIMAL(28,2) AS collected,
       sum(coalesce(amount, 0)) OVER (PARTITION BY loanmstid ORDER BY grid_date)::DECIMAL(28,2)
           AS collected_to_date
FROM grid LEFT JOIN contacted USING (loanmstid, grid_date) LEFT JOIN paid USING (loanmstid, grid_date)
