SELECT 'voicebot_history' AS table_name, voicebotqueueid AS queue_id, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows, count(DISTINCT loanmstid) AS loans
FROM voicebot_history t GROUP BY voicebotqueueid HAVING count(*) > 1
UNION ALL
SELECT 'whatsapp_history', whatsappqueueid, count(*), count(DISTINCT t), count(DISTINCT loanmstid)
FROM whatsapp_history t GROUP BY whatsappqueueid HAVING count(*) > 1
UNION ALL
SELECT 'blaster_history', blasterqueueid, count(*), count(DISTINCT t), count(DISTINCT loanmstid)
FROM blaster_history t GROUP BY blasterqueueid HAVING count(*) > 1
