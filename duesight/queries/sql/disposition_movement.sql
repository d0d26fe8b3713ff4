-- uses: cohort prior_best_disposition best_disposition
SELECT prior_category, best_category, count(*) AS loans,
       count(*) FILTER (best_rank < prior_rank) AS improved,
       count(*) FILTER (best_rank = prior_rank) AS unchanged,
       count(*) FILTER (best_rank > prior_rank) AS worsened
FROM cohort
LEFT JOIN prior_best_disposition USING (loanmstid)
LEFT JOIN best_disposition USING (loanmstid)
GROUP BY ALL
