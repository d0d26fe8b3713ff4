-- uses: classified_calls
SELECT loanmstid, queue_id AS voicebotqueueid, createddate, source_text, connected_flag,
       disposition, rank_val, category, is_ptp_source
FROM classified_calls WHERE channel = 'VoiceBot'
