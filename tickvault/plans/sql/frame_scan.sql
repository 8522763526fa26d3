-- Captured frames, one row per received message, unchanged.
SELECT frame_id, session_id, received_at, payload FROM feed_frames
