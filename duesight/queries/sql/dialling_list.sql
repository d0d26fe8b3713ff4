-- uses: base_accounts account_payments registered_deals latest_responses
WITH held AS (
    SELECT disbursementid, loanmstid, mobileno, overdueamount,
           upper(trim(coalesce(mobileno, ''), {space})) AS phone,
           CASE WHEN dnd_flag = 1 THEN 'dnd'
                WHEN loan_status = 'Inactive' THEN 'inactive'
                WHEN phone IN ('', '0', 'NAN') THEN 'no_phone'
                WHEN coalesce(total_collected, 0) >= overdueamount THEN 'cleared'
                WHEN state = 'active' THEN 'deal'
                WHEN last_response_status IN ('Pending', 'Fulfilled', 'Broken', 'Partially Paid')
                     AND last_response_promise::DATE > {end} THEN 'promised' END AS reason
    FROM base_accounts LEFT JOIN account_payments USING (disbursementid)
         LEFT JOIN registered_deals USING (disbursementid) LEFT JOIN latest_responses USING (loanmstid)
), decided AS (
    SELECT disbursementid, loanmstid, mobileno, overdueamount,
           coalesce(reason, if(row_number() OVER (
               PARTITION BY reason, phone ORDER BY overdueamount DESC, disbursementid) = 1,
               'call', 'shared_phone')) AS decision
    FROM held
)
SELECT *, CASE WHEN decision = 'call' THEN row_number() OVER (
    PARTITION BY decision ORDER BY overdueamount DESC, disbursementid) END AS queue_no
FROM decided
