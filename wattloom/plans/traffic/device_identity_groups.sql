WITH RECURSIVE
-- include: decoded_telemetry
, links AS MATERIALIZED (
    SELECT DISTINCT topic, device_ieee_addr AS address
    FROM valid_messages JOIN devices USING (seq) WHERE device_ieee_addr <> ''
),
reachable (topic, other) AS (
    SELECT topic, topic FROM links
    UNION
    SELECT reachable.topic, there.topic
    FROM reachable JOIN links AS here ON here.topic = other JOIN links AS there USING (address)
)
SELECT reachable.topic, min(other) AS group_topic,
       count(DISTINCT other) AS group_topics, count(DISTINCT address) AS group_addresses
FROM reachable JOIN links ON links.topic = other GROUP BY reachable.topic
