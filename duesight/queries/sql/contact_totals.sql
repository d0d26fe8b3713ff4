-- uses: report_accounts cohort_attempts chat_funnel promise_counts
SELECT disbursementid, loanmstid,
       coalesce(dials, 0) + coalesce(chat_attempts, 0) AS total_attempts,
       coalesce(answered, 0) + coalesce(chat_read_count, 0) AS total_connected,
       coalesce(dials, 0) AS total_calls, coalesce(answered, 0) AS total_calls_connected,
       coalesce(voice_ptp_count + chat_ptp_count, 0) AS total_ptp
FROM report_accounts
LEFT JOIN (SELECT loanmstid, sum(tries)::BIGINT AS dials, count(*) FILTER (connected) AS answered
           FROM cohort_attempts WHERE channel <> 'WhatsApp' GROUP BY loanmstid) USING (loanmstid)
LEFT JOIN chat_funnel USING (loanmstid)
LEFT JOIN promise_counts USING (loanmstid)
