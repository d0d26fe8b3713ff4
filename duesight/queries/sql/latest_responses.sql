-- uses: period_responses
WITH ordered AS (
    SELECT r, r.*, row_number() OVER (
        PARTITION BY loanmstid
        ORDER BY responsedatetime DESC, voicebotqueueid DESC, whatsappqueueid DESC, status,
                 promisedatetime) AS place
    FROM period_responses r
), firsts AS (
    SELECT loanmstid, arg_min(r, place) AS a,
           arg_min(r, place) FILTER (voicebotqueueid IS NOT NULL) AS v,
           arg_min(r, place) FILTER (whatsappqueueid IS NOT NULL) AS c
    FROM ordered GROUP BY loanmstid
)
SELECT loanmstid,
       a.responsedatetime AS last_response_time, a.status AS last_response_status,
       a.promisedatetime AS last_response_promise, a.voicebotqueueid AS last_response_voice_queue_id,
       a.whatsappqueueid AS last_response_chat_queue_id,
       v.responsedatetime AS voice_response_time, v.status AS voice_response_status,
       v.promisedatetime AS voice_response_promise, v.voicebotqueueid AS voice_response_queue_id,
       c.responsedatetime AS chat_response_time, c.status AS chat_response_status,
       c.promisedatetime AS chat_response_promise, c.whatsappqueueid AS chat_response_queue_id
FROM firsts
