-- Per topic partition: records, null keys, distinct keys and the most frequent key.
WITH records AS (
    SELECT DISTINCT * FROM (SELECT * FROM raw_messages UNION ALL SELECT * FROM reject_messages)
), per_key AS (
    SELECT topic, "partition", key, count(*) AS n FROM records GROUP BY ALL
), ranked AS (
    SELECT topic, "partition", key, n,
           row_number() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, key ASC) AS rk
    FROM per_key WHERE key IS NOT NULL
), totals AS (
    SELECT topic, "partition",
           sum(n) AS messages,
           coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS null_key_messages,
           count(key) AS distinct_keys
    FROM per_key GROUP BY ALL
)
SELECT t.topic, t."partition", t.messages, t.null_key_messages, t.distinct_keys,
       decode(r.key) AS top_key,
       r.n AS top_key_messages,
       r.n / t.messages AS top_key_share
FROM totals t
LEFT JOIN ranked r ON r.topic = t.topic AND r."partition" = t."partition" AND r.rk = 1
