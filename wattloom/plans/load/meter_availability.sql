WITH heard AS (
    SELECT meter_serial_number, epoch_ms(ts) // 600000 AS slot, count(*) AS readings,
           sum(linkquality) AS quality, count(linkquality) AS rated
    FROM meter_readings WHERE meter_serial_number IS NOT NULL GROUP BY ALL
),
slots AS (
    SELECT meter_serial_number,
           unnest(range(min(slot) // 144 * 144, max(slot) // 144 * 144 + 144)) AS slot
    FROM heard GROUP BY meter_serial_number
),
silences AS (
    SELECT *, slot - coalesce(
               max(slot) FILTER (readings > 0)
                   OVER (PARTITION BY meter_serial_number, slot // 144 ORDER BY slot),
               slot // 144 * 144 - 1
           ) AS silent_for
    FROM slots LEFT JOIN heard USING (meter_serial_number, slot)
)
SELECT meter_serial_number, epoch_ms(slot * 600000)::DATE AS day,
       coalesce(sum(readings), 0)::BIGINT AS readings,
       (144 - count(readings))::INT AS empty_windows,
       max(silent_for)::INT AS longest_silence,
       sum(quality) / nullif(sum(rated), 0) AS mean_linkquality
FROM silences GROUP BY ALL
