-- uses: all_attempts valid_responses
SELECT bankmstid, channel, campaignmstid, count(*) AS attempts,
       count(*) FILTER (connected) AS connected_rows, count(DISTINCT loanmstid) AS loans,
       count(DISTINCT queue_id) FILTER (promised) AS promised_queue_ids,
       connected_rows / attempts AS connect_rate
FROM (SELECT *, if(channel = 'VoiceBot',
                   queue_id IN (SELECT voicebotqueueid FROM valid_responses WHERE promise),
                   queue_id IN (SELECT whatsappqueueid FROM valid_responses WHERE promise)) AS promised
      FROM all_attempts WHERE channel <> 'Blaster')
GROUP BY bankmstid, channel, campaignmstid
