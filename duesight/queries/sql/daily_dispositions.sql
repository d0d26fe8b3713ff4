-- uses: voice_dispositions
WITH lasts AS (
    SELECT * FROM voice_dispositions
    QUALIFY row_number() OVER (
        PARTITION BY loanmstid, createddate::DATE
        ORDER BY createddate DESC, voicebotqueueid DESC NULLS FIRST, connected_flag DESC) = 1
)
SELECT loanmstid, createddate::DATE AS call_date, voicebotqueueid,
       coalesce((SELECT max(d.disposition) FROM voice_dispositions d
                 WHERE d.voicebotqueueid = l.voicebotqueueid AND trim(d.disposition, {space}) <> ''),
                if(connected_flag = 1, 'No Response', 'No Communication')) AS disposition
FROM lasts l
