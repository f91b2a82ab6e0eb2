WITH
-- include: decoded_telemetry
, sightings AS (
    SELECT * EXCLUDE (last_seen), 'meter' AS route FROM meter_messages
    UNION ALL BY NAME
    SELECT * EXCLUDE (last_seen), 'temperature' AS route FROM temperature_messages
)
SELECT device_ieee_addr AS ieee_addr, topic, route, device_friendly_name AS friendly_name,
       device_manufacturer_name AS manufacturer_name, device_model AS model, linkquality,
       min(ts) OVER device AS first_ts, ts AS last_ts, count(*) OVER device AS messages
FROM sightings WHERE device_ieee_addr IS NOT NULL
WINDOW device AS (PARTITION BY device_ieee_addr)
QUALIFY row_number() OVER (device ORDER BY ts DESC, seq DESC) = 1
