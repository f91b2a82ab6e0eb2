WITH feed AS (SELECT *, 'power' AS route FROM power_feed),
-- include: decoded_feed
SELECT * EXCLUDE (series_key) FROM power_messages
