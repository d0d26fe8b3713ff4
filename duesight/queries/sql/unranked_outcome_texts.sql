-- uses: all_attempts text_matches label_entries
SELECT channel, upper(trim(rtrim(trim(coalesce(text, ''), {space}), ':'), {space})) AS text_key,
       count(*) AS attempts, count(DISTINCT loanmstid) AS loans, min(createddate) AS first_seen,
       max(createddate) AS last_seen
FROM all_attempts a
WHERE channel <> 'WhatsApp'
  AND NOT EXISTS (SELECT 1 FROM text_matches m
                  WHERE m.text IS NOT DISTINCT FROM a.text AND m.rule_set = a.rule_set
                    AND (m.shorter_than IS NULL OR a.rule_duration < m.shorter_than))
  AND text_key NOT IN (SELECT label_key FROM label_entries WHERE rank_val IS NOT NULL)
GROUP BY ALL
