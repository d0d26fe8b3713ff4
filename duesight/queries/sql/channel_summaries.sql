-- uses: cohort classified_attempts
WITH counted AS (
    SELECT loanmstid, channel, attempt_date, connected FROM classified_attempts
    UNION ALL
    SELECT loanmstid, 'VoiceBot', createddate::DATE, strlen(recording) > 1
    FROM voicebot_history
    WHERE bankmstid = 53 AND createddate::DATE BETWEEN {start} AND {end} AND calltried > 0
      AND coalesce(callid, '') = '' AND loanmstid IN (SELECT loanmstid FROM cohort)
), totals AS (
    SELECT loanmstid, channel, max(attempt_date) AS last_date, count(*) AS row_count,
           count(*) FILTER (connected) AS connected_rows
    FROM counted GROUP BY ALL
), lasts AS (
    SELECT loanmstid, channel, disposition FROM classified_attempts
    QUALIFY row_number() OVER (
        PARTITION BY loanmstid, channel
        ORDER BY attempt_date DESC, queue_id DESC NULLS FIRST, createddate DESC, disposition) = 1
)
SELECT totals.*, if(connected_rows > 0, 'Connected', 'Not Connected') AS connection_label,
       (connected_rows > 0)::INT AS ever_connected, disposition AS last_disposition
FROM totals LEFT JOIN lasts USING (loanmstid, channel)
