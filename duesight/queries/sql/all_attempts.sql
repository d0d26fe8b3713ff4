SELECT 'VoiceBot' AS channel, 1 AS channel_no, loanmstid, bankmstid, campaignmstid,
       voicebotqueueid AS queue_id, createddate, calltried AS tries,
       coalesce(strlen(recording) > 1, false) AS connected, callduration AS duration,
       CASE WHEN connected THEN coalesce(extracolumn1, deposition) ELSE extracolumn1 END AS text,
       CASE WHEN connected THEN 'voice_connected' ELSE 'voice_unconnected' END AS rule_set,
       CASE WHEN callduration = 0 THEN 1 ELSE coalesce(callduration, 0) END AS rule_duration,
       extracolumn1 AS source_text, extracolumn2 AS reason, conclusion, recording
FROM voicebot_history
WHERE calltried > 0 AND callid <> ''
UNION ALL BY NAME
SELECT 'WhatsApp' AS channel, 2 AS channel_no, loanmstid, bankmstid, campaignmstid,
       whatsappqueueid AS queue_id, createddate, 1 AS tries, coalesce(isread, false) AS connected,
       extracolumn2 AS text, 'chat' AS rule_set, extracolumn3 AS reason, isread, isdelivered
FROM whatsapp_history
WHERE issent
UNION ALL BY NAME
SELECT 'Blaster' AS channel, 3 AS channel_no, loanmstid, bankmstid, blasterqueueid AS queue_id,
       createddate, calltried AS tries, coalesce(callconnected, false) AS connected,
       callduration AS duration, extracolumn1 AS text,
       CASE WHEN connected THEN 'blast_connected' ELSE 'blast_unconnected' END AS rule_set,
       CASE WHEN callduration = 0 THEN 1 ELSE coalesce(callduration, 0) END AS rule_duration,
       extracolumn1 AS source_text, conclusion
FROM blaster_history
WHERE calltried > 0
