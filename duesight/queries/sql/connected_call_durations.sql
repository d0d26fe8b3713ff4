-- uses: cohort_attempts
SELECT loanmstid,
       first(duration ORDER BY createddate DESC, channel_no, queue_id DESC, duration)
           AS last_call_duration,
       max(coalesce(duration, 0)) AS max_call_duration,
       max(coalesce(duration, 0)) FILTER (channel = 'VoiceBot') AS max_voice_duration
FROM cohort_attempts WHERE connected AND channel <> 'WhatsApp' GROUP BY loanmstid
