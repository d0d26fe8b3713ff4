-- uses: uploads
WITH states AS (
    SELECT bankmstid, disbursementid, inserted_date, loanclassification, branchcode, mobileno
    FROM uploads
    WHERE bankmstid IS NOT NULL AND disbursementid IS NOT NULL AND inserted_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bankmstid, disbursementid, inserted_date
                               ORDER BY source_table, loanclassification, branchcode, mobileno) = 1
), marked AS (
    SELECT *, row_number() OVER account = 1
              OR loanclassification IS DISTINCT FROM lag(loanclassification) OVER account
              OR branchcode IS DISTINCT FROM lag(branchcode) OVER account
              OR mobileno IS DISTINCT FROM lag(mobileno) OVER account AS starts
    FROM states WINDOW account AS (PARTITION BY bankmstid, disbursementid ORDER BY inserted_date)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY bankmstid, disbursementid
                                             ORDER BY inserted_date)::INT AS version_no
    FROM marked
)
SELECT bankmstid, disbursementid, version_no, loanclassification, branchcode, mobileno,
       min(inserted_date) AS valid_from,
       lead(min(inserted_date)) OVER (PARTITION BY bankmstid, disbursementid ORDER BY version_no)
           AS valid_to,
       count(*) AS uploads
FROM numbered
GROUP BY bankmstid, disbursementid, version_no, loanclassification, branchcode, mobileno
