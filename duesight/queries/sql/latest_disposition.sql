-- uses: classified_attempts
SELECT loanmstid, disposition AS latest_disposition, category AS latest_category,
       channel AS latest_channel, attempt_date AS latest_date
FROM classified_attempts
WHERE trim(disposition, {space}) <> ''
QUALIFY row_number() OVER (
    PARTITION BY loanmstid
    ORDER BY attempt_date DESC, channel_no, createddate DESC, queue_id DESC, disposition,
             category) = 1
