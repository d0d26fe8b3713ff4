-- uses: uploads cohort report_accounts
SELECT disbursementid,
       CASE WHEN NOT bool_or(source_table = 'rawfile') THEN 'backup_only'
            WHEN disbursementid NOT IN (SELECT disbursementid FROM cohort) THEN 'no_loan'
            ELSE 'bad_mobile' END AS reason,
       count(*) AS upload_rows, max(inserted_date) AS last_upload
FROM uploads
WHERE bankmstid = 53 AND inserted_date::DATE BETWEEN {start} AND {end} AND disbursementid IS NOT NULL
  AND disbursementid NOT IN (SELECT disbursementid FROM report_accounts)
GROUP BY disbursementid
