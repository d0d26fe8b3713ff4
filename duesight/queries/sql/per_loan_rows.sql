-- Every row that names a loan, with how it fares in each of the report's filters.
SELECT 'voicebot_history' AS table_name, loanmstid, bankmstid = 53 AS in_bank,
       createddate::DATE BETWEEN {start} AND {end} AS in_period,
       calltried > 0 AND callid <> '' AS eligible
FROM voicebot_history
UNION ALL
SELECT 'whatsapp_history', loanmstid, bankmstid = 53, createddate::DATE BETWEEN {start} AND {end},
       issent
FROM whatsapp_history
UNION ALL
SELECT 'blaster_history', loanmstid, bankmstid = 53, createddate::DATE BETWEEN {start} AND {end},
       calltried > 0
FROM blaster_history
UNION ALL
SELECT 'responses', loanmstid, bankmstid = 53, true, true FROM responses
UNION ALL
SELECT 'whatsapp_messages', loanmstid, true, messagedate::DATE BETWEEN {start} AND {end}, true
FROM whatsapp_messages
UNION ALL
SELECT 'payments', loanmstid, bankmstid = 53, collecteddate::DATE BETWEEN {start} AND {end}, true
FROM payments
