WITH dated AS (
    SELECT *, collecteddate::DATE AS day, date_trunc('month', collecteddate)::DATE AS month_start
    FROM payments WHERE bankmstid IS NOT NULL AND collecteddate IS NOT NULL
), calendar AS (
    SELECT *, unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE
                  AS pay_date
    FROM (SELECT DISTINCT bankmstid, month_start FROM dated)
)
SELECT bankmstid, pay_date,
       coalesce(sum(collectedamt) FILTER (day = pay_date), 0)::DECIMAL(28,2) AS collected,
       coalesce(sum(collectedamt) FILTER (day <= pay_date), 0)::DECIMAL(28,2) AS collected_to_date,
       count(DISTINCT loanmstid) FILTER (day <= pay_date AND collectedamt > 0) AS paying_loans_to_date
FROM calendar JOIN dated USING (bankmstid, month_start)
GROUP BY bankmstid, pay_date
