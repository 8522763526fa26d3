-- Exchange trades delivered in more than one frame, and whether the copies agree.
-- Frames are parsed with DuckDB's JSON reader, which keeps the first of repeated keys and
-- accepts NaN tokens; the captured frames carry neither, so it agrees with the strict rule here.
WITH decoded AS (
    SELECT frame_id, session_id, received_at, payload,
           coalesce(json_valid(payload), false)
             AND try(json_type(payload)) = 'OBJECT'
             AND (try(json_type(payload, '$.trades')) IS NULL
                  OR try(json_type(payload, '$.trades')) = 'NULL'
                  OR (try(json_type(payload, '$.trades')) = 'ARRAY'
                      AND coalesce(list_bool_and(list_transform(
                            try(json_extract(payload, '$.trades[*]')),
                            lambda x: json_type(x) IN ('OBJECT', 'NULL'))), true))) AS decoded
    FROM feed_frames
), frames AS (
    SELECT frame_id, session_id, received_at, decoded,
           CASE WHEN decoded AND try(json_type(payload, '$.type')) = 'VARCHAR'
                THEN try(json_extract_string(payload, '$.type')) END AS frame_type,
           CASE WHEN decoded AND try(json_type(payload, '$.product_id')) = 'VARCHAR'
                THEN try(json_extract_string(payload, '$.product_id')) END AS product_id,
           CASE WHEN decoded AND try(json_type(payload, '$.trades')) = 'ARRAY'
                THEN try(json_extract(payload, '$.trades[*]')) END AS trades
    FROM decoded
), exploded AS (
    SELECT frame_id, product_id,
           unnest(range(len(trades))) AS trade_index,
           unnest(trades) AS element
    FROM frames
    WHERE decoded AND frame_type = 'market_trades' AND len(trades) > 0
), trades AS (
    SELECT frame_id, CAST(trade_index AS INTEGER) AS trade_index, product_id,
           json_extract_string(element, '$.trade_id') AS trade_id,
           json_extract_string(element, '$.price') AS price,
           json_extract_string(element, '$.size') AS size,
           json_extract_string(element, '$.side') AS side,
           json_extract_string(element, '$.time') AS time
    FROM exploded
)
SELECT product_id, trade_id,
       count(*) AS occurrences,
       count(DISTINCT frame_id) AS frames,
       min(frame_id) AS first_frame_id,
       count(DISTINCT row(price, size, side, time)) = 1 AS identical
FROM trades
WHERE product_id <> '' AND trade_id <> ''
GROUP BY product_id, trade_id
HAVING count(*) >= 2
