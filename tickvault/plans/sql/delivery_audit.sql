-- Per topic partition of both topics: distinct offsets, offset range, missing offsets, repeated rows.
WITH captured AS (
    SELECT topic, "partition", "offset" FROM raw_messages
    UNION ALL
    SELECT topic, "partition", "offset" FROM reject_messages
), per_offset AS (
    SELECT topic, "partition", "offset", count(*) AS n FROM captured GROUP BY ALL
)
SELECT topic, "partition",
       count(*) AS messages,
       min("offset") AS first_offset,
       max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       sum(n) - count(*) AS repeated_rows
FROM per_offset
GROUP BY topic, "partition"
