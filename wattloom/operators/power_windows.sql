-- Ten-minute windows without grace over the readings in `arrivals`, by their `series`.
clocked AS (
    SELECT seq, series, epoch_ms(ts) AS ms, ms // 600000 * 600000 AS start_ms,
           CASE WHEN isfinite(current_summ_delivered)
                THEN floor(current_summ_delivered * 1000 + 0.5) ELSE 0 END::BIGINT AS wh,
           coalesce(apparent_power, 0) AS va,
           max(epoch_ms(ts)) OVER (
               PARTITION BY series ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS clock_ms,
           coalesce(clock_ms >= start_ms + 600000, false) AS late,
           max(epoch_ms(ts)) OVER (PARTITION BY series) >= start_ms + 600000 AS closed
    FROM arrivals WHERE series IS NOT NULL
),
windows_by_policy AS (
    SELECT with_late, series, epoch_ms(start_ms) AS window_start, closed,
           count(*) AS samples, count(*) FILTER (late) AS late_samples,
           epoch_ms(max(ms)) AS observed_at, max(wh) AS current_summ_delivered,
           max(wh) - min(wh) AS power_consumed, avg(va) AS apparent_power
    FROM (SELECT *, unnest([false, true]) AS with_late FROM clocked)
    WHERE with_late OR NOT late
    GROUP BY ALL
),
windows AS (SELECT * FROM windows_by_policy WHERE NOT with_late),
windows_with_late AS (SELECT * FROM windows_by_policy WHERE with_late)
