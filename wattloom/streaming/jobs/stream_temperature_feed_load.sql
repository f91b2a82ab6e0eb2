WITH feed AS (SELECT *, 'temperature' AS route FROM temperature_feed),
-- include: decoded_feed
SELECT * FROM temperature_rows
