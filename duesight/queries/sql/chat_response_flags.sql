-- uses: valid_responses cohort_attempts
SELECT whatsappqueueid, bool_or(paid)::INT AS has_paid, bool_or(denied)::INT AS has_denied,
       bool_or(promise)::INT AS has_ptp, max(promisedatetime) FILTER (promise) AS promise_time,
       max(responsedatetime) AS latest_response_time
FROM valid_responses
WHERE bankmstid = 53
  AND whatsappqueueid IN (SELECT queue_id FROM cohort_attempts WHERE channel = 'WhatsApp')
GROUP BY whatsappqueueid
