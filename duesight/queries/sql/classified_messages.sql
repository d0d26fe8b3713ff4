-- uses: matched_attempts label_entries chat_response_flags
-- Every message twice: once by its text alone, and once heeding responses.
WITH results AS (
    SELECT a.*, f.whatsappqueueid IS NOT NULL AS responded,
           (responded OR NOT blank)::INT AS connected_flag,
           CASE WHEN has_paid = 1 THEN 'Already Paid'
                WHEN has_denied = 1 THEN 'Refused to pay'
                WHEN has_ptp = 1 THEN 'PTP - WhatsApp'
                WHEN winner IS NOT NULL THEN winner
                WHEN NOT blank THEN text
                WHEN responded THEN 'Not Categorized'
                ELSE 'No Answer' END AS uncleaned,
           rtrim(trim(uncleaned, {space}), ':') AS result,
           CASE WHEN has_paid = 0 AND has_denied = 0 THEN promise_time::DATE END AS ptp_date
    FROM (SELECT *, unnest([false, true]) AS heeds_responses
          FROM matched_attempts WHERE channel = 'WhatsApp') a
    LEFT JOIN chat_response_flags f ON f.whatsappqueueid = if(heeds_responses, queue_id, NULL)
)
SELECT r.*, coalesce(rank_name, result) = 'Denied' AS refused,
       result IN ('PTP - WhatsApp', 'PTP Whatsapp - Free Text') AS promised,
       CASE WHEN refused THEN 'Refused to Pay' WHEN promised THEN result
            ELSE coalesce(alias_label, uncleaned) END AS disposition,
       CASE WHEN refused THEN 7 WHEN promised THEN 1
            ELSE coalesce(e.rank_val, if(connected_flag = 1, 9, 10.9)) END AS rank_val,
       CASE WHEN refused OR promised THEN 'Positive'
            ELSE coalesce(e.category, if(connected_flag = 1, 'Not Categorized', 'Positive'))
       END AS category
FROM results r LEFT JOIN label_entries e ON label_key = upper(trim(result, {space}))
