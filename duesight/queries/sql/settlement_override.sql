-- uses: cohort best_disposition registered_deals
SELECT disbursementid, loanmstid, dealid, best_disposition AS contact_disposition,
       if(dealid IS NULL, best_disposition, 'Settlement') AS final_disposition,
       if(dealid IS NULL, best_rank, 2) AS final_rank,
       if(dealid IS NULL, best_category, 'Positive') AS final_category
FROM cohort LEFT JOIN best_disposition USING (loanmstid)
     LEFT JOIN (FROM registered_deals WHERE state = 'active') USING (disbursementid)
