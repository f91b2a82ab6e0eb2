WITH
-- include: decoded_telemetry
SELECT coalesce(reason, route) AS outcome, count(*) AS messages,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
       coalesce(max(strlen(msg_value)), 0) AS max_value_bytes,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM decoded GROUP BY ALL
