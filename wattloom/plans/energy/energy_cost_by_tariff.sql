WITH
-- include: counter_steps
, prices AS (
    SELECT tariff, epoch_ms(valid_from) AS ms, arg_max(price_per_kwh, price_id) AS price
    FROM tariff_prices GROUP BY ALL
),
counted AS (
    SELECT *, coalesce(current_tarif, 'unknown') AS tariff FROM steps WHERE step IS NOT NULL
)
SELECT meter_serial_number, date_trunc('month', epoch_ms(counted.ms))::DATE AS month,
       counted.tariff,
       sum(step)::BIGINT AS energy_wh,
       coalesce(sum(step) FILTER (price IS NULL), 0)::BIGINT AS unpriced_wh,
       coalesce(sum(step * price) * 0.001, 0)::DECIMAL(24, 7) AS cost
FROM counted ASOF LEFT JOIN prices USING (tariff, ms) GROUP BY ALL
