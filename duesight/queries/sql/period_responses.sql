-- uses: cohort cohort_attempts valid_responses
SELECT loanmstid, voicebotqueueid, whatsappqueueid, status, promisedatetime, responsedatetime
FROM valid_responses
WHERE bankmstid = 53 AND responsedatetime::DATE BETWEEN {start} AND {end}
  AND loanmstid IN (SELECT loanmstid FROM cohort)
  AND ((SELECT max(coalesce(duration, 0)) FROM cohort_attempts
        WHERE channel = 'VoiceBot' AND queue_id = voicebotqueueid) <= 15) IS NOT TRUE
