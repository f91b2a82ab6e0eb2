WITH changed AS (
-- include: stream_dedup_consecutive
),
arrivals AS (SELECT *, epoch_ms(ts_ms) AS ts, msg_key AS series FROM changed),
-- include: power_windows
, feed AS (SELECT *, 'meter' AS route FROM meter_feed),
-- include: decoded_feed
, fates AS (
    SELECT msg_key, start_ms, CASE
        WHEN msg_key IS NULL OR reason IS NOT NULL THEN 'skipped'
        WHEN late IS NULL THEN 'filtered'
        WHEN late THEN 'late'
        WHEN closed THEN 'emitted'
        ELSE 'waiting'
    END AS fate
    FROM meter_feed JOIN decoded USING (seq) LEFT JOIN clocked USING (seq)
)
SELECT msg_key, count(*) AS messages,
       count(*) FILTER (fate = 'skipped') AS skipped,
       count(*) FILTER (fate = 'filtered') AS filtered,
       count(*) FILTER (fate = 'late') AS late,
       count(*) FILTER (fate = 'emitted') AS emitted,
       count(*) FILTER (fate = 'waiting') AS waiting,
       count(DISTINCT start_ms) FILTER (fate = 'emitted') AS emitted_windows
FROM fates GROUP BY msg_key
