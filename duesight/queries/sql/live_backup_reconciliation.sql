-- uses: uploads
WITH unmatched AS (
    (FROM rawfile EXCEPT FROM rawfile_backup) UNION ALL (FROM rawfile_backup EXCEPT FROM rawfile)
), counts AS (
    SELECT bankmstid, disbursementid, inserted_date,
           count(*) FILTER (source_table = 'rawfile') AS live_rows,
           count(*) FILTER (source_table = 'rawfile_backup') AS backup_rows
    FROM uploads GROUP BY ALL
)
SELECT *, CASE WHEN backup_rows = 0 THEN 'live_only' WHEN live_rows = 0 THEN 'backup_only'
               WHEN EXISTS (SELECT 1 FROM unmatched u
                            WHERE u.bankmstid IS NOT DISTINCT FROM c.bankmstid
                              AND u.disbursementid IS NOT DISTINCT FROM c.disbursementid
                              AND u.inserted_date IS NOT DISTINCT FROM c.inserted_date)
               THEN 'different' ELSE 'same' END AS verdict
FROM counts c
