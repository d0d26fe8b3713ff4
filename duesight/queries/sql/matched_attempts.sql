-- uses: cohort_attempts text_matches
SELECT *, coalesce(trim(text, {space}), '') = '' AS blank,
       (SELECT arg_min(m.disposition, m.rule_no) FROM text_matches m
        WHERE m.text IS NOT DISTINCT FROM a.text AND m.rule_set = a.rule_set
          AND (m.shorter_than IS NULL OR a.rule_duration < m.shorter_than)) AS winner
FROM cohort_attempts a
