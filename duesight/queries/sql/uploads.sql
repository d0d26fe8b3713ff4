SELECT *, 'rawfile' AS source_table FROM rawfile
UNION ALL
SELECT *, 'rawfile_backup' FROM rawfile_backup
