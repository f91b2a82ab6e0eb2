WITH feed AS (SELECT *, 'temperature' AS route FROM temperature_feed),
-- include: decoded_feed
, logged AS (
    SELECT room, epoch_ms(observed_at) AS ms,
           max(struct_pack(temperature, humidity, battery, link_quality, voltage)) AS before
    FROM temperature_log GROUP BY ALL
),
fed AS (
    SELECT room, epoch_ms(observed_at) AS ms,
           arg_max(struct_pack(temperature, humidity, battery, link_quality, voltage), seq) AS after
    FROM temperature_rows GROUP BY ALL
)
SELECT epoch_ms(ms) AS observed_at, room, kept.battery, kept.humidity, kept.temperature,
       kept.link_quality, kept.voltage,
       CASE WHEN before IS NULL THEN 'inserted' WHEN after <> before THEN 'updated'
           ELSE 'unchanged' END AS outcome
FROM (SELECT *, coalesce(after, before) AS kept FROM logged FULL JOIN fed USING (room, ms))
