-- Broker records captured more than once, and whether the copies differ.
WITH captured AS (
    SELECT * FROM raw_messages UNION ALL SELECT * FROM reject_messages
)
SELECT topic, "partition", "offset",
       count(*) AS copies,
       count(DISTINCT row(key, value, "timestamp", timestampType)) > 1 AS conflicting
FROM captured
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
