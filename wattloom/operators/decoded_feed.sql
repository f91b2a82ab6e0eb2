-- Decodes the messages in `feed`, whose `route` names the kind of body.
unwrapped AS (
    SELECT seq, epoch_ms(ts_ms) AS ts, route, msg_key AS feed_key, msg_value AS body,
           NULL::VARCHAR AS topic, NULL::VARCHAR AS reason
    FROM feed
),
-- include: decoded_bodies
