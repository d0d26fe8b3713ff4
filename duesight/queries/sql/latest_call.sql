-- uses: cohort_attempts voice_response_flags text_matches
WITH calls AS (
    SELECT a.*, f.* EXCLUDE (voicebotqueueid),
           (SELECT arg_min(m.disposition, m.rule_no) FROM text_matches m
            WHERE m.text IS NOT DISTINCT FROM a.text
              AND m.rule_set = if(a.connected, 'call_code', 'carrier')
              AND (m.shorter_than IS NULL OR a.duration < m.shorter_than)) AS code,
           (SELECT arg_min(m.disposition, m.rule_no) FROM text_matches m
            WHERE m.text IS NOT DISTINCT FROM a.text
              AND m.rule_set = if(a.connected, 'call_category', 'carrier')
              AND (m.shorter_than IS NULL OR a.duration < m.shorter_than)) AS kind,
           regexp_replace(coalesce(text, ''), 'busy', 'Busy', 'gi') AS own_words,
           connected AND promise_time IS NOT NULL AS dated
    FROM cohort_attempts a LEFT JOIN voice_response_flags f ON voicebotqueueid = queue_id
    WHERE channel = 'VoiceBot'
)
SELECT loanmstid,
       sum(tries) OVER loan::BIGINT AS voice_attempts,
       count(*) FILTER (connected) OVER loan AS voice_connected_count,
       count(*) FILTER (NOT connected) OVER loan AS voice_not_connected_count,
       attempt_date AS voice_date, queue_id AS voice_queue_id, connected AS voice_connected_latest,
       coalesce(recording, '') = '' AS voice_not_connected_latest,
       coalesce(has_paid, 0) AS call_has_paid, coalesce(has_denied, 0) AS call_has_denied,
       coalesce(has_ptp, 0) AS call_has_ptp, promise_time AS call_promise_time,
       if(dated AND code = 'PTP', 'PTP - Date', rtrim(trim(coalesce(code, own_words), {space}), ':'))
           AS call_code,
       if(dated AND kind = 'PTP', 'PTP - Date', rtrim(trim(coalesce(kind, own_words), {space}), ':'))
           AS call_category,
       reason AS call_reason
FROM calls
WINDOW loan AS (PARTITION BY loanmstid)
QUALIFY row_number() OVER (
    PARTITION BY loanmstid
    ORDER BY createddate DESC, queue_id DESC, connected, voice_not_connected_latest, call_code,
             call_category, call_reason) = 1
