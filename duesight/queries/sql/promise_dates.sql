-- uses: heeded_calls classified_calls classified_messages
SELECT loanmstid, best.disposition AS best_disposition, best.channel AS best_channel,
       best.ptp_date AS best_ptp_date,
       if(chat.disposition = 'PTP - WhatsApp', chat.ptp_date, NULL) AS chat_ptp_date
FROM (SELECT loanmstid,
             first(a ORDER BY rank_val, connected_flag DESC, channel = 'WhatsApp', attempt_date DESC,
                              if(channel = 'WhatsApp', NULL, queue_id) DESC, channel_no,
                              createddate DESC, disposition, category, source_text, is_ptp_source,
                              ptp_date) AS best,
             first(a ORDER BY attempt_date DESC, connected_flag DESC, rank_val, disposition,
                              category, ptp_date) FILTER (channel = 'WhatsApp') AS chat
      FROM (SELECT * FROM heeded_calls
            UNION ALL BY NAME SELECT * FROM classified_calls WHERE channel = 'Blaster'
            UNION ALL BY NAME SELECT * FROM classified_messages WHERE heeds_responses) a
      GROUP BY loanmstid)
