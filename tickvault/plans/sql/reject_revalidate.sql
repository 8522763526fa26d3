-- Each dead-lettered original validated again, compared with its stored reason.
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
), originals AS (
    SELECT topic, "partition", "offset",
           CASE WHEN try(json_type(text, '$.reason')) = 'VARCHAR' THEN json_extract_string(text, '$.reason') END AS stored_reason,
           json_extract_string(text, '$.original.source') AS source,
           json_extract_string(text, '$.original.type') AS type,
           json_extract_string(text, '$.original.product_id') AS product_id,
           json_extract_string(text, '$.original.price') AS price,
           json_extract_string(text, '$.original.size') AS size,
           json_extract_string(text, '$.original.side') AS side,
           json_extract_string(text, '$.original.ts_event') AS ts_event,
           json_extract_string(text, '$.original.ts_ingest') AS ts_ingest
    FROM objects
    WHERE is_object AND try(json_type(text, '$.original')) = 'OBJECT'
), reasons AS (
    SELECT topic, "partition", "offset", stored_reason,
           CASE WHEN source IS NULL OR source = '' THEN 'missing_field:source'
                WHEN type IS NULL OR type = '' THEN 'missing_field:type'
                WHEN product_id IS NULL OR product_id = '' THEN 'missing_field:product_id'
                WHEN price IS NULL OR price = '' THEN 'missing_field:price'
                WHEN size IS NULL OR size = '' THEN 'missing_field:size'
                WHEN side IS NULL OR side = '' THEN 'missing_field:side'
                WHEN ts_event IS NULL OR ts_event = '' THEN 'missing_field:ts_event'
                WHEN ts_ingest IS NULL OR ts_ingest = '' THEN 'missing_field:ts_ingest' END AS required_reason,
           CASE WHEN type = 'trade' THEN NULL ELSE 'bad_type' END AS type_reason,
           CASE WHEN side IN ('buy', 'sell') THEN NULL ELSE 'bad_side' END AS side_reason,
           CASE WHEN coalesce(regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                              OR regexp_full_match(lower(trim(price, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), '[+-]?(nan|inf|infinity)'), false)
                 AND coalesce(regexp_full_match(trim(size, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                              OR regexp_full_match(lower(trim(size, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), '[+-]?(nan|inf|infinity)'), false)
                THEN NULL ELSE 'bad_numeric' END AS numeric_reason
    FROM originals
), verdicts AS (
    SELECT topic, "partition", "offset", stored_reason,
           coalesce(required_reason, type_reason, side_reason, numeric_reason) AS recomputed_reason
    FROM reasons
)
SELECT topic, "partition", "offset", stored_reason, recomputed_reason,
       stored_reason IS NOT DISTINCT FROM recomputed_reason AS agrees
FROM verdicts
