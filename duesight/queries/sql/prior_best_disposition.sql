-- uses: cohort prior_calls prior_messages valid_responses text_matches label_entries
WITH calls AS (
    SELECT *, coalesce(trim(coalesce(extracolumn1, deposition), {space}), '') AS text,
           CASE WHEN callduration = 0 THEN 1 ELSE coalesce(callduration, 0) END AS seconds
    FROM prior_calls
), results AS (
    SELECT loanmstid, coalesce(
        (SELECT CASE WHEN bool_or(paid) THEN 'Already Paid' WHEN bool_or(denied) THEN 'Refused to pay'
                     WHEN bool_or(promise) THEN 'PTP' END
         FROM valid_responses r
         WHERE r.bankmstid = 53 AND r.voicebotqueueid = c.voicebotqueueid AND c.callduration > 15),
        CASE WHEN text = '' THEN if(strlen(recording) > 1, 'No Response', 'No Communication') END,
        (SELECT arg_min(m.disposition, m.rule_no) FROM text_matches m
         WHERE m.text = c.text AND m.rule_set = 'prior_voice'
           AND (m.shorter_than IS NULL OR c.seconds < m.shorter_than)),
        text) AS uncleaned
    FROM calls c
    UNION ALL
    SELECT loanmstid,
        (SELECT CASE WHEN bool_or(paid) THEN 'Already Paid' WHEN bool_or(denied) THEN 'Refused to pay'
                     WHEN bool_or(promise) THEN 'PTP - WhatsApp' ELSE 'No Answer' END
         FROM valid_responses r WHERE r.bankmstid = 53 AND r.whatsappqueueid = m.whatsappqueueid)
    FROM prior_messages m
)
SELECT loanmstid, coalesce(rank_val, 999) AS prior_rank,
       if(coalesce(rank_name, result) = 'Denied', 'Refused to Pay', coalesce(alias_label, uncleaned))
           AS prior_disposition,
       coalesce(category, 'Not Categorized') AS prior_category
FROM (SELECT *, rtrim(trim(uncleaned, {space}), ':') AS result FROM results)
LEFT JOIN label_entries ON label_key = upper(trim(result, {space}))
WHERE loanmstid IN (SELECT loanmstid FROM cohort)
QUALIFY row_number() OVER (PARTITION BY loanmstid
                           ORDER BY prior_rank, prior_disposition, prior_category) = 1
