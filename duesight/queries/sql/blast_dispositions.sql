-- uses: classified_calls
SELECT loanmstid, queue_id AS blasterqueueid, createddate, source_text, connected_flag,
       disposition, rank_val, category
FROM classified_calls WHERE channel = 'Blaster'
