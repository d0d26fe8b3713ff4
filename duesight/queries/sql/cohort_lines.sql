-- uses: cohort
SELECT loanmstid, messagedate, coalesce(content, '') AS content
FROM whatsapp_messages
WHERE assignedto IS DISTINCT FROM 'System' AND messagedate::DATE BETWEEN {start} AND {end}
  AND loanmstid IN (SELECT loanmstid FROM cohort)
