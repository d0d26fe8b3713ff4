-- uses: matched_attempts label_entries
SELECT a.*, connected::INT AS connected_flag,
       CASE WHEN channel = 'Blaster' AND result LIKE 'PTP - %' AND result <> 'PTP - WhatsApp'
            THEN 'PTP'
            ELSE coalesce(alias_label, ranked_label, if(connected, 'Other', 'No Answer'))
       END AS disposition,
       coalesce(e.rank_val, 999) AS rank_val,
       coalesce(e.category, if(connected, 'Not Categorized', 'Not Contactable')) AS category,
       (channel = 'VoiceBot' AND result IN (
           'PTP', 'PTP - Date', 'PTP Date', 'PTP - Token Amount',
           'PTP (Promise to Pay) - Settlement', 'Promise to Pay', 'Pay Later', 'Pending'
       ))::INT AS is_ptp_source
FROM (SELECT *, rtrim(trim(coalesce(winner, text, ''), {space}), ':') AS result
      FROM matched_attempts WHERE channel <> 'WhatsApp') a
LEFT JOIN label_entries e ON label_key = upper(trim(result, {space}))
