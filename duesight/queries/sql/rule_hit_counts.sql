-- uses: all_attempts text_matches
WITH hits AS (
    SELECT rule_no, rule_no = min(rule_no) OVER (PARTITION BY attempt_no) AS won
    FROM (SELECT *, row_number() OVER () AS attempt_no FROM all_attempts) a
    JOIN text_matches m ON m.text IS NOT DISTINCT FROM a.text AND m.rule_set = a.rule_set
    WHERE m.shorter_than IS NULL OR a.rule_duration < m.shorter_than
)
SELECT rule_no, rule_set, count(won) AS matched_rows, count(*) FILTER (won) AS won_rows
FROM disposition_rules LEFT JOIN hits USING (rule_no)
WHERE rule_set IN ('voice_connected', 'voice_unconnected', 'chat', 'blast_connected',
                   'blast_unconnected')
GROUP BY ALL
