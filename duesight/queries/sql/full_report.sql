-- uses: full_master contact_totals engagement_indicators payment_resolution daily_timeline
SELECT m.disbursementid, customername, customerid, mobileno, branchname,
       '''' || branchcode || '''' AS branchcode, loanclassification, loan_status,
       if(dnd_flag = 1, 'Yes', 'No') AS dnd, overdueamount, m.emiamount, totaloutstanding,
       total_attempts, total_connected, total_calls, total_calls_connected, attempted,
       any_connected, voice_connected, blast_connected, chat_connected, total_ptp,
       last_connected_date, last_connected_channel, last_call_duration, max_call_duration,
       coalesce(best_disposition, '') AS best_disposition, '' AS ptp_type,
       coalesce(best_category, '') AS best_category, coalesce(best_channel, '') AS best_channel,
       best_date, NULL::DATE AS best_ptp_date, coalesce(best_source_text, '') AS best_source_text,
       coalesce(latest_disposition, '') AS latest_disposition,
       coalesce(latest_category, '') AS latest_category,
       coalesce(latest_channel, '') AS latest_channel, latest_date, calling_date,
       voice_date, coalesce(voice_attempts, 0) AS voice_attempts,
       coalesce(voice_connected_count, 0) AS voice_connected_count, voice_cn_nc, voice_cn_flag,
       voice_latest_dp, coalesce(prior_disposition, '') AS prior_disposition, voice_ptp_date,
       blast_date, coalesce(blast_attempts, 0) AS blast_attempts,
       coalesce(blast_connected_count, 0) AS blast_connected_count, blast_cn_nc, blast_cn_flag,
       blast_latest_dp,
       chat_date, coalesce(chat_attempts, 0) AS chat_attempts,
       coalesce(chat_delivered_count, 0) AS chat_delivered_count,
       coalesce(chat_read_count, 0) AS chat_read_count,
       coalesce(chat_connected_count, 0) AS chat_connected_count, chat_sent_flag,
       chat_delivered_flag, chat_read_flag, chat_latest_dp, NULL::DATE AS chat_ptp_date,
       all_messages,
       coalesce(last_collected_amount, 0) AS last_collected_amount, last_collection_date,
       m.total_collected, t.* EXCLUDE (loanmstid, disbursementid), collection_ge_emi, resolve_pos
FROM full_master m
JOIN contact_totals c ON c.loanmstid = m.loanmstid
JOIN engagement_indicators e ON e.loanmstid = m.loanmstid
JOIN daily_timeline t ON t.loanmstid = m.loanmstid
JOIN payment_resolution p ON p.disbursementid = m.disbursementid
