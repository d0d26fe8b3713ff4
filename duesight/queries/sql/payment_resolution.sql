-- uses: report_accounts account_payments
SELECT disbursementid, emiamount, total_collected,
       if(coalesce(total_collected, 0) >= emiamount, coalesce(total_collected, 0), 0)
           AS collection_ge_emi,
       if(coalesce(total_collected, 0) >= emiamount, emiamount, 0) AS resolve_pos
FROM report_accounts LEFT JOIN account_payments USING (disbursementid)
