-- uses: prior_calls prior_messages valid_responses
WITH dated AS (
    SELECT 'rawfile' AS name, disbursementid AS key, inserted_date AS time, bankmstid FROM rawfile
    UNION ALL SELECT 'rawfile_backup', disbursementid, inserted_date, bankmstid FROM rawfile_backup
    UNION ALL SELECT 'voicebot_history', loanmstid::TEXT, createddate, bankmstid FROM voicebot_history
    UNION ALL SELECT 'whatsapp_history', loanmstid::TEXT, createddate, bankmstid FROM whatsapp_history
    UNION ALL SELECT 'blaster_history', loanmstid::TEXT, createddate, bankmstid FROM blaster_history
    UNION ALL SELECT 'whatsapp_messages', loanmstid::TEXT, messagedate, 53 FROM whatsapp_messages
    UNION ALL SELECT 'payments', loanmstid::TEXT, collecteddate, bankmstid FROM payments
), scoped AS (
    SELECT name, key, time FROM dated WHERE bankmstid = 53 AND time::DATE BETWEEN {start} AND {end}
), extracted AS (
    SELECT * FROM scoped
    UNION ALL SELECT 'responses', loanmstid::TEXT, responsedatetime FROM valid_responses
              WHERE bankmstid = 53
    UNION ALL SELECT 'loanmst', loanmstid::TEXT, NULL FROM loanmst
              WHERE bankmstid = 53 AND disbursementid IN (SELECT key FROM scoped WHERE name = 'rawfile')
    UNION ALL SELECT 'voice_prior', loanmstid::TEXT, createddate FROM prior_calls
    UNION ALL SELECT 'chat_prior', loanmstid::TEXT, createddate FROM prior_messages
)
SELECT extract_name, count(name) AS row_count, count(DISTINCT key) AS distinct_keys,
       min(time) AS first_time, max(time) AS last_time
FROM (SELECT unnest(['rawfile', 'rawfile_backup', 'loanmst', 'voicebot_history', 'whatsapp_history',
                     'blaster_history', 'responses', 'whatsapp_messages', 'payments', 'voice_prior',
                     'chat_prior']) AS extract_name)
LEFT JOIN extracted ON name = extract_name
GROUP BY extract_name
