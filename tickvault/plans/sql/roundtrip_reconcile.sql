-- Delivered sends whose captured record is missing or differs from what was sent.
WITH records AS (
    SELECT DISTINCT * FROM (SELECT * FROM raw_messages UNION ALL SELECT * FROM reject_messages)
)
SELECT s.send_id, s.topic, s."partition", s."offset",
       CASE WHEN r.topic IS NULL THEN 'missing' ELSE 'mismatch' END AS status
FROM send_log s
LEFT JOIN records r
  ON r.topic = s.topic AND r."partition" = s."partition" AND r."offset" = s."offset"
WHERE s.outcome = 'delivered'
  AND (r.topic IS NULL
       OR r.value IS DISTINCT FROM encode(s.value)
       OR r.key IS DISTINCT FROM encode(s.key))
