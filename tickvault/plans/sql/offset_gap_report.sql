-- Runs of missing offsets inside each partition's observed offset range.
WITH offsets AS (
    SELECT DISTINCT topic, "partition", "offset" FROM (
        SELECT topic, "partition", "offset" FROM raw_messages
        UNION ALL
        SELECT topic, "partition", "offset" FROM reject_messages)
), nexts AS (
    SELECT topic, "partition", "offset",
           lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS next_offset
    FROM offsets
)
SELECT topic, "partition",
       "offset" + 1 AS gap_start,
       next_offset - 1 AS gap_end,
       next_offset - "offset" - 1 AS gap_size
FROM nexts
WHERE next_offset - "offset" > 1
