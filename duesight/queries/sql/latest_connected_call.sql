-- uses: cohort_attempts
SELECT loanmstid, createddate, conclusion, recording
FROM cohort_attempts
WHERE channel = 'VoiceBot' AND connected
QUALIFY row_number() OVER (PARTITION BY loanmstid
                           ORDER BY createddate DESC, queue_id DESC, conclusion, recording) = 1
