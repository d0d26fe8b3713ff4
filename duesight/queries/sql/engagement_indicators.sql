-- uses: full_master chat_reply_days text_matches
WITH accounts AS (
    SELECT *, coalesce(chat_date IS NOT NULL AND (
                  chat_isread OR chat_response_queue_id IS NOT NULL
                  OR loanmstid IN (SELECT loanmstid FROM chat_reply_days)), false) AS was_read,
           (SELECT arg_min(m.disposition, m.rule_no) FROM text_matches m
            WHERE m.text = blast_code AND m.rule_set = 'blast_display'
              AND m.shorter_than IS NULL) AS display
    FROM full_master
)
SELECT disbursementid, loanmstid,
       CASE WHEN voice_connected_latest THEN 'CN' WHEN voice_not_connected_latest THEN 'NC'
            ELSE '' END AS voice_cn_nc,
       (voice_cn_nc = 'CN')::INT AS voice_cn_flag,
       coalesce(voice_latest_disposition, '') AS voice_latest_dp,
       call_promise_time::DATE AS voice_ptp_date,
       CASE blast_connected_latest WHEN true THEN 'CN' WHEN false THEN 'NC' ELSE '' END AS blast_cn_nc,
       (blast_cn_nc = 'CN')::INT AS blast_cn_flag,
       CASE WHEN blast_cn_nc = '' THEN ''
            WHEN trim(blast_code, {space}) = '' THEN if(blast_cn_nc = 'CN', 'No Response', 'No Answer')
            ELSE coalesce(display, blast_code) END AS blast_latest_dp,
       (chat_date IS NOT NULL)::INT AS chat_sent_flag,
       coalesce(was_read OR chat_isdelivered, false)::INT AS chat_delivered_flag,
       was_read::INT AS chat_read_flag,
       coalesce(chat_latest_disposition, '') AS chat_latest_dp
FROM accounts
