-- uses: cohort best_disposition classified_attempts label_entries
WITH events AS (
    SELECT loanmstid, createddate, channel, channel_no,
           coalesce(rank_name, result) = 'Denied' AS refuses,
           connected_flag = 1 AND NOT refuses AND upper(text) LIKE '%SETTLEMENT%'
               AND regexp_matches(upper(text), 'PTP|PROMISE|PENDING') AS agrees
    FROM classified_attempts LEFT JOIN label_entries ON label_key = upper(trim(result, {space}))
), deals AS (
    SELECT loanmstid, createddate::DATE AS deal_date, channel AS deal_channel,
           CASE WHEN EXISTS (SELECT 1 FROM events r WHERE r.loanmstid = d.loanmstid AND r.refuses
                                                      AND r.createddate > d.createddate)
                THEN 'withdrawn'
                WHEN {end} - createddate::DATE > 15 THEN 'expired' ELSE 'active' END AS status
    FROM events d WHERE agrees
    QUALIFY row_number() OVER (PARTITION BY loanmstid ORDER BY createddate DESC, channel_no) = 1
)
SELECT disbursementid, loanmstid, best_disposition, best_category, deal_date, deal_channel,
       coalesce(status, 'none') AS deal_status, deal_status = 'active' AS overridden,
       if(overridden, 'Settlement', best_disposition) AS final_disposition,
       if(overridden, 'Positive', best_category) AS final_category
FROM cohort LEFT JOIN best_disposition USING (loanmstid) LEFT JOIN deals USING (loanmstid)
