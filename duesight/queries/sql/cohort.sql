SELECT loanmstid, disbursementid, isactive, dnd
FROM loanmst
WHERE bankmstid = 53
  AND disbursementid IN (SELECT disbursementid FROM rawfile
                         WHERE bankmstid = 53 AND inserted_date::DATE BETWEEN {start} AND {end})
QUALIFY row_number() OVER (PARTITION BY disbursementid
                           ORDER BY isactive DESC NULLS FIRST, loanmstid DESC) = 1
