-- uses: attempt_log
WITH firsts AS (
    SELECT * FROM attempt_log
    QUALIFY row_number() OVER (
        PARTITION BY loanmstid, channel
        ORDER BY attempt_date DESC, connected_flag DESC, rank_val, disposition, category) = 1
)
SELECT loanmstid,
       max(disposition) FILTER (channel = 'VoiceBot') AS voice_latest_disposition,
       max(category) FILTER (channel = 'VoiceBot') AS voice_latest_category,
       max(attempt_date) FILTER (channel = 'VoiceBot') AS voice_latest_date,
       max(disposition) FILTER (channel = 'WhatsApp') AS chat_latest_disposition,
       max(category) FILTER (channel = 'WhatsApp') AS chat_latest_category,
       max(attempt_date) FILTER (channel = 'WhatsApp') AS chat_latest_date,
       max(disposition) FILTER (channel = 'Blaster') AS blast_latest_disposition,
       max(category) FILTER (channel = 'Blaster') AS blast_latest_category,
       max(attempt_date) FILTER (channel = 'Blaster') AS blast_latest_date
FROM firsts GROUP BY loanmstid
