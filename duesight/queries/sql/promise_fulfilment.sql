-- uses: valid_responses
SELECT r.loanmstid, responsedatetime, promisedatetime, count(p.loanmstid) AS payment_rows,
       coalesce(sum(collectedamt), 0)::DECIMAL(28,2) AS paid_amount,
       CASE WHEN promisedatetime::DATE < responsedatetime::DATE THEN 'backdated'
            WHEN paid_amount > 0 THEN 'kept' ELSE 'unpaid' END AS verdict
FROM (SELECT DISTINCT loanmstid, responsedatetime, promisedatetime FROM valid_responses
      WHERE promise AND loanmstid IS NOT NULL AND responsedatetime IS NOT NULL
        AND promisedatetime IS NOT NULL) r
LEFT JOIN payments p ON p.loanmstid = r.loanmstid
                    AND collecteddate::DATE BETWEEN responsedatetime::DATE AND promisedatetime::DATE
GROUP BY r.loanmstid, responsedatetime, promisedatetime
