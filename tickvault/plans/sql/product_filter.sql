-- Market-trade frames whose product is on the default list, plus frames without a product.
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
), listed AS (
    SELECT DISTINCT trim(entry, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS product_id
    FROM product_lists WHERE list_name = 'default'
)
SELECT f.frame_id, f.product_id, CAST(coalesce(len(f.trades), 0) AS INTEGER) AS n_trades
FROM frames f
WHERE f.decoded AND f.frame_type = 'market_trades'
  AND (f.product_id IS NULL OR f.product_id = '' OR f.product_id IN (SELECT product_id FROM listed))
