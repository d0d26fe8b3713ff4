-- uses: classified_calls voice_response_flags rank_entries
WITH calls AS (
    SELECT c.*, CASE WHEN result = 'PTP' THEN promise_time::DATE END AS ptp_date
    FROM classified_calls c LEFT JOIN voice_response_flags ON voicebotqueueid = queue_id
    WHERE channel = 'VoiceBot'
)
SELECT * FROM calls WHERE ptp_date IS NULL
UNION ALL
SELECT calls.* REPLACE (
    'PTP - Date' AS disposition, coalesce(r.rank_val, 999) AS rank_val,
    coalesce(r.category, if(connected, 'Not Categorized', 'Not Contactable')) AS category)
FROM calls LEFT JOIN rank_entries r ON label_key = 'PTP DATE' WHERE ptp_date IS NOT NULL
