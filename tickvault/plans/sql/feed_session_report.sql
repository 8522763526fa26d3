-- Per connection: frames, time span, undecodable frames, market-trade frames and their trades.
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
)
SELECT session_id, count(*) AS frames,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) FILTER (WHERE NOT decoded) AS undecodable,
       count(*) FILTER (WHERE decoded AND frame_type = 'market_trades') AS trade_frames,
       CAST(coalesce(sum(coalesce(len(trades), 0)) FILTER (WHERE decoded AND frame_type = 'market_trades'), 0) AS BIGINT) AS trade_elements
FROM frames
GROUP BY session_id
