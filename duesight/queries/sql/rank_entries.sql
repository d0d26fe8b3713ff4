SELECT upper(trim(disposition, {space})) AS label_key, disposition AS ranked_label, rank_val, category
FROM disposition_ranking
QUALIFY row_number() OVER (PARTITION BY label_key ORDER BY rank_val, category, entry_no) = 1
