-- uses: rank_entries
WITH aliases AS (
    SELECT upper(trim(raw_disposition, {space})) AS label_key, *
    FROM disposition_aliases
    QUALIFY row_number() OVER (PARTITION BY label_key ORDER BY alias_no) = 1
)
SELECT a.label_key, normalized_disposition AS alias_label, ranking_disposition AS rank_name,
       ranked_label, rank_val, category
FROM aliases a LEFT JOIN rank_entries r ON r.label_key = upper(trim(ranking_disposition, {space}))
UNION ALL BY NAME
SELECT * FROM rank_entries WHERE label_key NOT IN (SELECT label_key FROM aliases)
