-- uses: cohort_attempts valid_responses
SELECT loanmstid, day AS last_connected_date, channel AS last_connected_channel
FROM (SELECT loanmstid, attempt_date AS day, channel, channel_no FROM cohort_attempts WHERE connected
      UNION ALL
      SELECT a.loanmstid, responsedatetime::DATE, channel, channel_no
      FROM cohort_attempts a JOIN valid_responses r ON whatsappqueueid = queue_id
      WHERE channel = 'WhatsApp' AND r.bankmstid = 53 AND responsedatetime IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY loanmstid ORDER BY day DESC, channel_no) = 1
