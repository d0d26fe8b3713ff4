-- uses: cohort uploads
SELECT loanmstid, disbursementid, customername, customerid, mobileno, branchname, branchcode,
       bankmstid, loanclassification,
       CASE WHEN isactive THEN 'Active' ELSE 'Inactive' END AS loan_status,
       CASE WHEN dnd THEN 1 ELSE 0 END AS dnd_flag,
       coalesce(u.overdueamount, 0) AS overdueamount,
       coalesce(u.emiamount, 0) AS emiamount,
       coalesce(u.totaloutstanding, 0) AS totaloutstanding
FROM cohort JOIN uploads u USING (disbursementid)
WHERE bankmstid = 53 AND inserted_date::DATE BETWEEN {start} AND {end}
QUALIFY row_number() OVER (
    PARTITION BY disbursementid
    ORDER BY inserted_date DESC, source_table, customername, customerid, mobileno, branchname,
             branchcode, loanclassification, u.overdueamount, u.emiamount, u.totaloutstanding) = 1
