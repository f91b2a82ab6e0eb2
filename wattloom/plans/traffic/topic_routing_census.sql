WITH
-- include: decoded_telemetry
SELECT topic, route, feed_key, count(*) AS messages,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM unwrapped WHERE topic IS NOT NULL GROUP BY ALL
