-- Arrival time of each frame as ISO-8601 UTC text with a +00:00 offset.
SELECT frame_id,
       strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN microsecond(timezone('UTC', received_at)) % 1000000 = 0 THEN ''
               ELSE '.' || lpad(CAST(microsecond(timezone('UTC', received_at)) % 1000000 AS VARCHAR), 6, '0') END
       || '+00:00' AS received_text
FROM feed_frames
