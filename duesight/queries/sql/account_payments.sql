-- uses: cohort_payments
SELECT disbursementid,
       first(collectedamt ORDER BY collecteddate DESC, collectedamt) AS last_collected_amount,
       max(collecteddate)::DATE AS last_collection_date,
       coalesce(sum(collectedamt), 0)::DECIMAL(28,2) AS total_collected
FROM cohort_payments GROUP BY disbursementid
