-- uses: cohort_attempts text_matches
WITH blasts AS (
    SELECT *, upper(trim(coalesce(text, ''), {space})) AS folded,
           (SELECT arg_min(m.disposition, m.rule_no) FROM text_matches m
            WHERE m.text IS NOT DISTINCT FROM a.text AND m.rule_set = 'carrier'
              AND (m.shorter_than IS NULL OR a.duration < m.shorter_than)) AS carrier
    FROM cohort_attempts a WHERE channel = 'Blaster'
)
SELECT loanmstid,
       sum(tries) OVER loan::BIGINT AS blast_attempts,
       count(*) FILTER (connected) OVER loan AS blast_connected_count,
       count(*) FILTER (NOT connected) OVER loan AS blast_not_connected_count,
       attempt_date AS blast_date, queue_id AS blast_queue_id, connected AS blast_connected_latest,
       rtrim(trim(CASE WHEN connected AND folded LIKE '%SETTLEMENT%' AND duration < 60
                            AND NOT regexp_matches(folded, 'PTP|PROMISE|PENDING') THEN 'Other'
                       WHEN connected AND folded = '' THEN 'No Response'
                       WHEN connected THEN text
                       WHEN carrier IS NOT NULL THEN carrier
                       WHEN folded = '' THEN 'No Communication'
                       ELSE text END, {space}), ':') AS blast_code,
       duration AS blast_duration, conclusion AS blast_conclusion
FROM blasts
WINDOW loan AS (PARTITION BY loanmstid)
QUALIFY row_number() OVER (
    PARTITION BY loanmstid
    ORDER BY createddate DESC, queue_id DESC, connected, blast_code, duration, conclusion) = 1
