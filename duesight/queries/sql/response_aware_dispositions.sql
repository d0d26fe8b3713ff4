-- uses: heeded_calls classified_messages
SELECT loanmstid, channel, queue_id, createddate, connected_flag, disposition, rank_val, category,
       ptp_date
FROM (SELECT * FROM heeded_calls
      UNION ALL BY NAME SELECT * FROM classified_messages WHERE heeds_responses)
