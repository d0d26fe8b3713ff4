-- uses: uploads
WITH states AS (
    SELECT bankmstid, disbursementid, date_trunc('month', inserted_date)::DATE AS month_start,
           loanclassification, totaloutstanding
    FROM uploads
    WHERE bankmstid IS NOT NULL AND disbursementid IS NOT NULL AND inserted_date IS NOT NULL
      AND loanclassification IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bankmstid, disbursementid, month_start
        ORDER BY inserted_date DESC, source_table, loanclassification, totaloutstanding) = 1
), flows AS (
    SELECT a.bankmstid, a.month_start, a.loanclassification AS from_pool,
           b.loanclassification AS to_pool, count(*) AS accounts,
           sum(coalesce(a.totaloutstanding, 0))::DECIMAL(28,2) AS outstanding
    FROM states a
    LEFT JOIN states b ON b.bankmstid = a.bankmstid AND b.disbursementid = a.disbursementid
                      AND b.month_start = a.month_start + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, accounts / sum(accounts) OVER (PARTITION BY bankmstid, month_start, from_pool) AS roll_rate
FROM flows
