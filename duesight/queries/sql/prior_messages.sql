SELECT * FROM whatsapp_history
WHERE bankmstid = 53 AND issent
  AND createddate >= date_trunc('month', {start}) - INTERVAL 1 MONTH AND createddate < {start}
  AND campaignmstid IN (1283, 1442, 1974, 1975, 2305, 2313)
