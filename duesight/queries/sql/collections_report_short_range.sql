-- uses: full_report
-- period: 2026-06-15 2026-06-17
SELECT disbursementid, customerid, branchname, loan_status, overdueamount, totaloutstanding,
       total_attempts, total_calls, total_calls_connected, voice_connected, blast_connected,
       chat_connected, last_connected_date, last_connected_channel, best_disposition, best_channel,
       latest_disposition, latest_category, latest_channel, latest_date, voice_date,
       voice_connected_count, voice_cn_flag, voice_latest_dp, prior_disposition, blast_date,
       blast_connected_count, blast_cn_nc, blast_cn_flag, chat_date, chat_delivered_count,
       chat_connected_count, chat_sent_flag, chat_delivered_flag, chat_latest_dp, all_messages,
       last_collection_date, total_collected, day_15_jun_26, day_16_jun_26, day_17_jun_26
FROM full_report
