-- Each meter's counter in Wh, and its steps in event-time order; null where not credible.
counters AS (
    SELECT seq, meter_serial_number, epoch_ms(ts) AS ms, current_tarif,
           CASE WHEN isfinite(current_summ_delivered)
                THEN floor(current_summ_delivered * 1000 + 0.5) ELSE 0 END::BIGINT AS wh
    FROM meter_readings WHERE meter_serial_number IS NOT NULL
),
steps AS (
    SELECT *, lag(ms) OVER in_time AS previous_ms, wh - lag(wh) OVER in_time AS rise,
           CASE WHEN abs(rise) <= 100000 THEN rise END AS step
    FROM counters WHERE wh > 0
    WINDOW in_time AS (PARTITION BY meter_serial_number ORDER BY ms, seq)
    QUALIFY previous_ms IS NOT NULL
)
