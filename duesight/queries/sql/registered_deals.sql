SELECT l.disbursementid, dealid, agreeddate::DATE AS deal_date, 'Register' AS deal_channel,
       CASE WHEN withdrawndate::DATE <= {end} THEN 'withdrawn'
            WHEN validuntildate::DATE < {end} THEN 'expired' ELSE 'active' END AS state
FROM settlement_deals d JOIN loanmst l USING (loanmstid)
WHERE d.bankmstid = 53 AND l.bankmstid = 53 AND agreeddate::DATE <= {end}
QUALIFY row_number() OVER (
    PARTITION BY l.disbursementid ORDER BY state <> 'active', agreeddate DESC, dealid DESC) = 1
