-- Every rule that a text meets, its duration limit aside. Null is among the texts.
WITH stored AS (
    SELECT extracolumn1 AS text FROM voicebot_history UNION SELECT deposition FROM voicebot_history
    UNION SELECT extracolumn2 FROM whatsapp_history UNION SELECT extracolumn1 FROM blaster_history
    UNION SELECT disposition FROM disposition_rules
    UNION SELECT unnest(['Other', 'No Response', 'No Communication', NULL])
), texts AS (
    SELECT DISTINCT unnest([text, trim(text, {space}), rtrim(trim(text, {space}), ':')]) AS text
    FROM stored
), forms AS (
    SELECT text, upper(trim(coalesce(text, ''), {space})) AS folded,
           regexp_replace(ltrim(folded, '0123456789'), '[^A-Z0-9]', '', 'g') AS code
    FROM texts
)
SELECT text, rule_set, rule_no, shorter_than, disposition
FROM forms, disposition_rules
WHERE CASE match_kind WHEN 'contains' THEN contains(folded, keyword)
                      WHEN 'equals' THEN folded = keyword
                      WHEN 'code' THEN code = keyword
                      WHEN 'exact' THEN text = keyword END
  AND (also_keyword IS NULL OR contains(folded, also_keyword))
