-- uses: report_accounts
SELECT disbursementid, row_number() OVER (ORDER BY disbursementid) AS row_no,
       (row_no + 99) // 100 AS page_no, (row_no - (page_no - 1) * 100)::INT AS page_row,
       (count(*) OVER () + 99) // 100 AS page_count, customername, mobileno, overdueamount
FROM report_accounts
