-- uses: all_attempts
SELECT loanmstid, channel, disbursementid, coalesce(dnd, false) AS own_flag, count(*) AS attempts,
       count(*) FILTER (connected) AS connected_rows, min(createddate) AS first_time,
       max(createddate) AS last_time
FROM loanmst l JOIN all_attempts USING (loanmstid)
WHERE dnd OR EXISTS (SELECT 1 FROM loanmst o WHERE o.dnd AND o.bankmstid = l.bankmstid
                                                AND o.disbursementid = l.disbursementid)
GROUP BY ALL
