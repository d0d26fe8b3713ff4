-- uses: all_attempts
WITH loans AS (
    SELECT bankmstid, date_trunc('month', createddate)::DATE AS month_start, loanmstid,
           coalesce(min(state) FILTER (channel = 'VoiceBot'), 'unused') AS voice_state,
           coalesce(min(state) FILTER (channel = 'WhatsApp'), 'unused') AS chat_state,
           coalesce(min(state) FILTER (channel = 'Blaster'), 'unused') AS blast_state
    FROM (SELECT *, if(connected, 'reached', 'tried') AS state FROM all_attempts)
    WHERE bankmstid IS NOT NULL AND loanmstid IS NOT NULL AND createddate IS NOT NULL
    GROUP BY ALL
), mixes AS (
    SELECT bankmstid, month_start, voice_state, chat_state, blast_state, count(*) AS loans
    FROM loans GROUP BY ALL
)
SELECT *, loans / sum(loans) OVER (PARTITION BY bankmstid, month_start) AS loan_share FROM mixes
