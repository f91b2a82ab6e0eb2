WITH feed AS (SELECT *, 'meter' AS route FROM meter_feed),
-- include: decoded_feed
, arrivals AS (SELECT *, msg_key AS series FROM meter_messages),
-- include: power_windows
SELECT series AS msg_key, epoch_ms(observed_at) AS ts_ms,
       current_summ_delivered AS current_summ_delivered_wh, power_consumed AS power_consumed_wh,
       apparent_power
FROM windows WHERE closed
