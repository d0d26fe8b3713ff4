-- uses: label_entries
SELECT label_key, coalesce(alias_label, ranked_label) AS shown_label, rank_val, category,
       (SELECT count(*) FROM disposition_aliases
        WHERE upper(trim(raw_disposition, {space})) = label_key) AS alias_rows,
       (SELECT count(*) FROM disposition_ranking
        WHERE upper(trim(disposition, {space})) = label_key) AS ranking_rows
FROM label_entries
