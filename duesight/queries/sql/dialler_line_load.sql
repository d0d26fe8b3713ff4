WITH calls AS (
    SELECT DISTINCT *, epoch_us(createddate) AS started, greatest(ceil(callduration), 1) AS seconds
    FROM (
        SELECT 'VoiceBot' AS channel, bankmstid, loanmstid, voicebotqueueid, createddate, callduration
        FROM voicebot_history WHERE calltried > 0 AND callid <> ''
        UNION ALL
        SELECT 'Blaster', bankmstid, loanmstid, blasterqueueid, createddate, callduration
        FROM blaster_history WHERE calltried > 0
    )
    WHERE bankmstid IS NOT NULL AND createddate IS NOT NULL AND callduration >= 0 AND isfinite(callduration)
), loads AS (
    SELECT bankmstid, channel, createddate, (
        SELECT count(*) FROM calls other
        WHERE other.bankmstid = own.bankmstid AND other.channel = own.channel
          AND other.started <= own.started AND (own.started - other.started) // 1000000 < other.seconds
    ) AS lines
    FROM calls own
)
SELECT bankmstid, channel, date_trunc('hour', createddate) AS hour_start, count(*) AS calls,
       max(lines) AS peak_lines, first(createddate ORDER BY lines DESC, createddate) AS peak_time
FROM loads GROUP BY ALL
