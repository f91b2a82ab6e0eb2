WITH
-- include: decoded_telemetry
, progress AS (SELECT *, count(reason) OVER (ORDER BY seq) = 0 AS delivered FROM decoded)
SELECT min(seq) FILTER (NOT delivered) AS stop_seq,
       arg_min(ts, seq) FILTER (NOT delivered) AS stop_ts,
       arg_min(reason, seq) FILTER (NOT delivered) AS reason,
       count(*) FILTER (delivered AND route = 'temperature') AS temperature_messages,
       count(*) FILTER (delivered AND route = 'meter') AS meter_messages,
       count(*) FILTER (delivered AND route = 'unrouted') AS unrouted_messages,
       count(*) FILTER (NOT delivered) AS unprocessed_messages
FROM progress
