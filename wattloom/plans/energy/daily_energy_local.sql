WITH
-- include: counter_steps
, days AS (
    SELECT meter_serial_number, timezone('Europe/Paris', to_timestamp(ms // 1000))::DATE AS day,
           coalesce(sum(step), 0)::BIGINT AS energy_wh,
           count(step) AS counted_steps, count(*) - count(step) AS skipped_steps
    FROM steps GROUP BY ALL
)
SELECT *, sum(energy_wh) OVER (
           PARTITION BY meter_serial_number, date_trunc('month', day) ORDER BY day
       )::BIGINT AS month_to_date_wh
FROM days
