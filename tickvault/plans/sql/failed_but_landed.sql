-- Sends reported as failed whose exact message landed anyway, with the number of landed copies.
WITH records AS (
    SELECT DISTINCT * FROM (SELECT * FROM raw_messages UNION ALL SELECT * FROM reject_messages)
)
SELECT s.send_id, s.topic, count(*) AS landed_copies
FROM send_log s
JOIN records r
  ON r.topic = s.topic
 AND r.value = encode(s.value)
 AND r.key IS NOT DISTINCT FROM encode(s.key)
WHERE s.outcome = 'failed'
GROUP BY s.send_id, s.topic
