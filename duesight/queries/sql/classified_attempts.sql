-- uses: classified_calls classified_messages
SELECT * FROM classified_calls
UNION ALL BY NAME
SELECT *, 0 AS is_ptp_source FROM classified_messages WHERE NOT heeds_responses
