SELECT * FROM voicebot_history
WHERE bankmstid = 53 AND calltried > 0 AND callid IS NOT NULL
  AND createddate >= date_trunc('month', {start}) - INTERVAL 1 MONTH AND createddate < {start}
  AND campaignmstid IN (2, 3, 4, 5, 6, 8, 9, 10, 11, 12,
                        1282, 1441, 1972, 1973, 1979, 2010, 2304, 2312)
