-- uses: cohort_attempts chat_funnel
SELECT loanmstid, 1 AS attempted, greatest(voice, blast, chat) AS any_connected,
       voice AS voice_connected, blast AS blast_connected, chat AS chat_connected
FROM (SELECT loanmstid, bool_or(connected AND channel = 'VoiceBot')::INT AS voice,
             bool_or(connected AND channel = 'Blaster')::INT AS blast
      FROM cohort_attempts GROUP BY loanmstid)
LEFT JOIN (SELECT loanmstid, (chat_read_count > 0)::INT AS chat FROM chat_funnel) USING (loanmstid)
