-- uses: cohort best_disposition registered_deals
SELECT disbursementid, loanmstid, best_disposition, best_category, deal_date, deal_channel,
       coalesce(state, 'none') AS deal_status, deal_status = 'active' AS overridden,
       if(overridden, 'Settlement', best_disposition) AS final_disposition,
       if(overridden, 'Positive', best_category) AS final_category
FROM cohort LEFT JOIN best_disposition USING (loanmstid) LEFT JOIN registered_deals USING (disbursementid)
