-- Producer sends by topic, outcome and error, with time span and acknowledgements.
SELECT topic, outcome, error,
       count(*) AS sends,
       min(sent_at) AS first_sent,
       max(sent_at) AS last_sent,
       count(acked_at) AS acked
FROM send_log
GROUP BY topic, outcome, error
