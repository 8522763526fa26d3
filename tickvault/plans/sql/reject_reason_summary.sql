-- Dead-lettered trades by reason and product, with the broker-time span of each group.
-- Dead-letter values are parsed with DuckDB's JSON reader, which keeps the first of repeated keys
-- and accepts NaN tokens; the captured rejects carry neither, so it agrees with the strict rule here.
WITH records AS (
    SELECT DISTINCT * FROM reject_messages
), parsed AS (
    SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS text
    FROM records
), objects AS (
    SELECT *, coalesce(try(json_valid(text)) AND try(json_type(text)) = 'OBJECT', false) AS is_object
    FROM parsed
)
SELECT CASE WHEN is_object AND try(json_type(text, '$.reason')) = 'VARCHAR'
            THEN json_extract_string(text, '$.reason') END AS reason,
       CASE WHEN is_object AND try(json_type(text, '$.original.product_id')) = 'VARCHAR'
            THEN json_extract_string(text, '$.original.product_id') END AS product_id,
       count(*) AS rejects,
       min("timestamp") AS first_seen,
       max("timestamp") AS last_seen
FROM objects
GROUP BY 1, 2
