WITH feed AS (SELECT *, 'meter' AS route FROM meter_feed),
-- include: decoded_feed
SELECT seq, epoch_ms(ts) AS ts_ms, msg_key, current_summ_delivered, apparent_power
FROM meter_messages WHERE msg_key IS NOT NULL
QUALIFY current_summ_delivered IS DISTINCT FROM
        lag(current_summ_delivered) OVER (PARTITION BY msg_key ORDER BY seq)
