-- uses: valid_responses cohort_attempts
SELECT voicebotqueueid, bool_or(paid)::INT AS has_paid, bool_or(denied)::INT AS has_denied,
       bool_or(promise)::INT AS has_ptp, max(promisedatetime) FILTER (promise) AS promise_time
FROM valid_responses
WHERE bankmstid = 53 AND voicebotqueueid IN (
    SELECT queue_id FROM cohort_attempts WHERE channel = 'VoiceBot' AND duration > 15)
GROUP BY voicebotqueueid
