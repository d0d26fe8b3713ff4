-- uses: classified_messages
WITH messages AS (
    SELECT *, coalesce(isread OR isdelivered, false) AS seen,
           coalesce((SELECT arg_min(r.disposition, entry_no) FROM disposition_ranking r
                     WHERE upper(trim(r.disposition, {space})) = upper(result)), result) AS chat_label
    FROM classified_messages WHERE heeds_responses
)
SELECT loanmstid, attempt_date AS chat_date, queue_id AS chat_queue_id, isread AS chat_isread,
       isdelivered AS chat_isdelivered, chat_label, reason AS chat_reason
FROM messages
QUALIFY row_number() OVER (
    PARTITION BY loanmstid
    ORDER BY list_position([responded, seen AND blank, NOT blank, true], true), createddate DESC,
             blank DESC, seen, queue_id DESC, isread, isdelivered, chat_label, reason) = 1
