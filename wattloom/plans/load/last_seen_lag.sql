WITH lags AS (
    SELECT meter_serial_number, epoch_ms(ts) - CASE
               WHEN regexp_full_match(last_seen, '\d{1,13}') THEN last_seen::BIGINT
               WHEN regexp_full_match(
                   last_seen,
                   '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,3})?(Z|[+-]\d\d:\d\d)'
               ) THEN epoch_ms(TRY_CAST(last_seen AS TIMESTAMPTZ))
           END AS lag_ms
    FROM meter_readings WHERE meter_serial_number IS NOT NULL
)
SELECT meter_serial_number, count(*) AS readings, count(lag_ms) AS readable,
       min(lag_ms) AS min_lag_ms,
       quantile_disc(lag_ms, 0.5) AS median_lag_ms, max(lag_ms) AS max_lag_ms
FROM lags GROUP BY ALL
