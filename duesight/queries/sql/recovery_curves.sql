-- uses: uploads
WITH entries AS (
    SELECT bankmstid, disbursementid, inserted_date::DATE AS entry_day, loanclassification AS pool
    FROM uploads
    WHERE bankmstid IS NOT NULL AND disbursementid IS NOT NULL AND entry_day <= DATE '2026-07-05'
    QUALIFY row_number() OVER (
        PARTITION BY bankmstid, disbursementid ORDER BY inserted_date, source_table, pool) = 1
), accounts AS (
    SELECT *, (SELECT min(collecteddate::DATE) FROM payments p
               WHERE p.bankmstid = e.bankmstid AND p.disbursementid = e.disbursementid AND collectedamt > 0
                     AND collecteddate::DATE BETWEEN entry_day AND DATE '2026-07-05') AS first_paid
    FROM entries e
), counted AS (
    SELECT bankmstid, pool, (coalesce(first_paid, DATE '2026-07-05') - entry_day)::INTEGER AS day_no,
           count(first_paid) AS paid, count(*) - count(first_paid) AS censored
    FROM accounts GROUP BY ALL
), risks AS (
    SELECT bankmstid, pool, day_no,
           sum(paid + censored) OVER (PARTITION BY bankmstid, pool ORDER BY day_no DESC)::BIGINT AS at_risk,
           paid, censored
    FROM counted
)
SELECT *, product(1 - paid / at_risk) OVER (PARTITION BY bankmstid, pool ORDER BY day_no) AS unpaid_share
FROM risks
