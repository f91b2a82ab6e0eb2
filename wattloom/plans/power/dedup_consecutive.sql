SELECT seq, ts, meter_serial_number, current_summ_delivered, apparent_power
FROM meter_readings
QUALIFY coalesce(current_summ_delivered, 0) IS DISTINCT FROM
        lag(coalesce(current_summ_delivered, 0))
            OVER (PARTITION BY meter_serial_number ORDER BY seq)
