WITH wide AS (
    SELECT 'rawfile' AS table_name, count(*) AS row_count,
           count(DISTINCT [disbursementid]) AS distinct_keys, count(*) - count(COLUMNS('.*')) AS "\0"
    FROM rawfile
    UNION ALL BY NAME
    SELECT 'rawfile_backup' AS table_name, count(*) AS row_count,
           count(DISTINCT [disbursementid]) AS distinct_keys, count(*) - count(COLUMNS('.*')) AS "\0"
    FROM rawfile_backup
    UNION ALL BY NAME
    SELECT 'loanmst' AS table_name, count(*) AS row_count,
           count(DISTINCT [loanmstid]) AS distinct_keys, count(*) - count(COLUMNS('.*')) AS "\0"
    FROM loanmst
    UNION ALL BY NAME
    SELECT 'voicebot_history' AS table_name, count(*) AS row_count,
           count(DISTINCT [loanmstid]) AS distinct_keys, count(*) - count(COLUMNS('.*')) AS "\0"
    FROM voicebot_history
    UNION ALL BY NAME
    SELECT 'whatsapp_history' AS table_name, count(*) AS row_count,
           count(DISTINCT [loanmstid]) AS distinct_keys, count(*) - count(COLUMNS('.*')) AS "\0"
    FROM whatsapp_history
    UNION ALL BY NAME
    SELECT 'blaster_history' AS table_name, count(*) AS row_count,
           count(DISTINCT [loanmstid]) AS distinct_keys, count(*) - count(COLUMNS('.*')) AS "\0"
    FROM blaster_history
    UNION ALL BY NAME
    SELECT 'responses' AS table_name, count(*) AS row_count,
           count(DISTINCT [loanmstid]) AS distinct_keys, count(*) - count(COLUMNS('.*')) AS "\0"
    FROM responses
    UNION ALL BY NAME
    SELECT 'whatsapp_messages' AS table_name, count(*) AS row_count,
           count(DISTINCT [loanmstid]) AS distinct_keys, count(*) - count(COLUMNS('.*')) AS "\0"
    FROM whatsapp_messages
    UNION ALL BY NAME
    SELECT 'payments' AS table_name, count(*) AS row_count,
           count(DISTINCT [loanmstid]) AS distinct_keys, count(*) - count(COLUMNS('.*')) AS "\0"
    FROM payments
)
SELECT table_name, column_name, null_count, row_count, distinct_keys,
       row_count - distinct_keys AS surplus_keys
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (table_name, row_count, distinct_keys))
      INTO NAME column_name VALUE null_count)
