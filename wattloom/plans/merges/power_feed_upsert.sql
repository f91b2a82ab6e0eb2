WITH feed AS (SELECT *, 'power' AS route FROM power_feed),
-- include: decoded_feed
, candidates AS (
    SELECT * EXCLUDE (observed_at), epoch_ms(observed_at) AS ms, 'stored' AS origin FROM power_log
    UNION ALL BY NAME
    SELECT * EXCLUDE (observed_at), epoch_ms(observed_at) AS ms, 'feed' AS origin
    FROM power_messages WHERE series_key IS NOT NULL
)
SELECT series_key, epoch_ms(ms // 600000 * 600000) AS window_start, epoch_ms(ms) AS observed_at,
       current_summ_delivered, power_consumed, apparent_power, origin
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY series_key, ms // 600000
    ORDER BY ms DESC, seq DESC NULLS LAST,
             current_summ_delivered DESC, power_consumed DESC, apparent_power DESC
) = 1
