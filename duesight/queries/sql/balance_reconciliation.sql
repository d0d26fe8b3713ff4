-- uses: uploads
WITH balances AS (
    SELECT bankmstid, disbursementid, inserted_date AS to_time,
           first(totaloutstanding ORDER BY source_table, totaloutstanding) AS closing_balance
    FROM uploads
    WHERE bankmstid IS NOT NULL AND disbursementid IS NOT NULL AND inserted_date IS NOT NULL
          AND totaloutstanding IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT *, lag(to_time) OVER account AS from_time, lag(closing_balance) OVER account AS opening_balance
    FROM balances WINDOW account AS (PARTITION BY bankmstid, disbursementid ORDER BY to_time)
), booked AS (
    SELECT b.bankmstid, b.disbursementid, from_time, to_time, opening_balance, closing_balance,
           count(collecteddate) AS payment_rows, coalesce(sum(collectedamt), 0)::DECIMAL(28,2) AS collected
    FROM pairs b LEFT JOIN payments p
        ON p.bankmstid = b.bankmstid AND p.disbursementid = b.disbursementid
           AND collecteddate > from_time AND collecteddate <= to_time
    WHERE from_time IS NOT NULL GROUP BY ALL
)
SELECT *, (collected + closing_balance - opening_balance)::DECIMAL(28,2) AS unexplained,
       CASE sign(unexplained) WHEN 0 THEN 'balanced' WHEN 1 THEN 'too_high' ELSE 'too_low' END AS verdict
FROM booked
