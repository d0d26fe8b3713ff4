-- uses: uploads
WITH RECURSIVE accounts AS (
    SELECT DISTINCT bankmstid, disbursementid, nullif(trim(customerid, {space}), '') AS customer,
           CASE WHEN lower(trim(mobileno, {space})) NOT IN ('', '0', 'nan')
                THEN trim(mobileno, {space}) END AS phone
    FROM uploads WHERE bankmstid IS NOT NULL AND disbursementid IS NOT NULL
), links AS (
    SELECT bankmstid, a.disbursementid AS member, b.disbursementid AS other
    FROM accounts a JOIN accounts b USING (bankmstid, customer)
    UNION
    SELECT bankmstid, a.disbursementid, b.disbursementid
    FROM accounts a JOIN accounts b USING (bankmstid, phone)
), reach AS (
    SELECT bankmstid, disbursementid, disbursementid AS member FROM accounts
    UNION
    SELECT bankmstid, disbursementid, other FROM reach JOIN links USING (bankmstid, member)
)
SELECT bankmstid, disbursementid, min(member) AS group_id, count(*) AS group_size
FROM reach GROUP BY ALL
