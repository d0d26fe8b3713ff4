-- uses: period_responses
SELECT loanmstid, count(voicebotqueueid) AS voice_ptp_count, count(whatsappqueueid) AS chat_ptp_count
FROM period_responses
WHERE status IN ('Pending', 'Fulfilled', 'Broken', 'Partially Paid')
GROUP BY loanmstid
