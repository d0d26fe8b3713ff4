-- uses: attempt_log
SELECT loanmstid, disposition AS best_disposition, category AS best_category,
       channel AS best_channel, attempt_date AS best_date, source_text AS best_source_text,
       is_ptp_source AS best_is_ptp_source, source_queue_id AS best_queue_id,
       rank_val AS best_rank, connected_flag AS best_connected_flag
FROM attempt_log
QUALIFY row_number() OVER (
    PARTITION BY loanmstid
    ORDER BY rank_val, connected_flag DESC, source_priority, attempt_date DESC,
             source_queue_id DESC, list_position(['VoiceBot', 'WhatsApp', 'Blaster'], channel),
             createddate DESC, disposition, category, source_text, is_ptp_source) = 1
