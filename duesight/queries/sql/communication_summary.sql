-- uses: base_accounts best_disposition channel_summaries
SELECT a.*, b.* EXCLUDE (loanmstid),
       v.last_date AS voice_last_date, v.row_count AS voice_row_count,
       v.connected_rows AS voice_connected_rows, v.connection_label AS voice_connection_label,
       v.ever_connected AS voice_ever_connected, v.last_disposition AS voice_last_disposition,
       c.last_date AS chat_last_date, c.row_count AS chat_row_count,
       c.connected_rows AS chat_connected_rows, c.connection_label AS chat_connection_label,
       c.ever_connected AS chat_ever_connected, c.last_disposition AS chat_last_disposition,
       s.last_date AS blast_last_date, s.row_count AS blast_row_count,
       s.connected_rows AS blast_connected_rows, s.connection_label AS blast_connection_label,
       s.ever_connected AS blast_ever_connected, s.last_disposition AS blast_last_disposition
FROM base_accounts a
LEFT JOIN best_disposition b ON b.loanmstid = a.loanmstid
LEFT JOIN channel_summaries v ON v.loanmstid = a.loanmstid AND v.channel = 'VoiceBot'
LEFT JOIN channel_summaries c ON c.loanmstid = a.loanmstid AND c.channel = 'WhatsApp'
LEFT JOIN channel_summaries s ON s.loanmstid = a.loanmstid AND s.channel = 'Blaster'
