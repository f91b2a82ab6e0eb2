WITH sightings AS (
    SELECT meter_serial_number, ts, update_info.installed_version, update_info.state,
           row_number() OVER (PARTITION BY meter_serial_number ORDER BY ts, seq) AS n
    FROM meter_readings WHERE meter_serial_number IS NOT NULL AND update_info IS NOT NULL
),
runs AS (
    SELECT *,
           n - row_number()
               OVER (PARTITION BY meter_serial_number, installed_version, state ORDER BY n) AS run
    FROM sightings
),
periods AS (
    SELECT meter_serial_number, installed_version, state,
           min(n) AS first_n, min(ts) AS valid_from, count(*) AS readings
    FROM runs GROUP BY meter_serial_number, installed_version, state, run
)
SELECT meter_serial_number, row_number() OVER in_time AS period_no, installed_version, state,
       valid_from, lead(valid_from) OVER in_time AS valid_to, readings
FROM periods WINDOW in_time AS (PARTITION BY meter_serial_number ORDER BY first_n)
