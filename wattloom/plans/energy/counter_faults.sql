WITH
-- include: counter_steps
, once AS (SELECT min(seq) AS seq, meter_serial_number, ms, wh FROM counters GROUP BY ALL),
present AS (
    SELECT *, coalesce(
               wh - lag(wh) OVER in_time > 100000 AND wh - lead(wh) OVER in_time > 100000, false
           ) AS spike
    FROM once WHERE wh > 0 WINDOW in_time AS (PARTITION BY meter_serial_number ORDER BY ms, seq)
),
classified AS (
    SELECT *, 'missing' AS fault FROM once WHERE wh <= 0
    UNION ALL BY NAME
    SELECT *, 'spike' AS fault FROM present WHERE spike
    UNION ALL BY NAME
    SELECT *, lag(wh) OVER (PARTITION BY meter_serial_number ORDER BY ms, seq) AS previous_wh,
           CASE
               WHEN wh < previous_wh - 100000 THEN 'reset'
               WHEN wh < previous_wh THEN 'backstep'
               WHEN wh > previous_wh + 100000 THEN 'jump'
           END AS fault
    FROM present WHERE NOT spike
)
SELECT seq, meter_serial_number, epoch_ms(ms) AS ts, fault, wh, previous_wh
FROM classified WHERE fault IS NOT NULL
