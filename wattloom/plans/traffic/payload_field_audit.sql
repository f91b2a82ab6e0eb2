WITH
-- include: decoded_telemetry
, audited AS (
    SELECT route, doc FROM decoded
    WHERE route IN ('temperature', 'meter') AND (reason IS NULL OR reason = 'bad_field')
),
bodies AS (SELECT route, count(*) AS bodies FROM audited GROUP BY route),
mentions AS (
    SELECT route, field, false AS declared, json_type(doc, '$."' || field || '"') AS sent
    FROM (SELECT *, unnest(json_keys(doc)) AS field FROM audited)
    UNION ALL
    SELECT route, field, true, NULL
    FROM (SELECT route, unnest(paths) AS field FROM declared_fields) WHERE field NOT LIKE '%.%'
)
SELECT route, field, bool_or(declared) AS declared,
       bodies - count(sent) AS n_absent,
       count(*) FILTER (sent = 'NULL') AS n_null,
       count(*) FILTER (sent IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
       count(*) FILTER (sent = 'VARCHAR') AS n_text,
       count(*) FILTER (sent = 'BOOLEAN') AS n_boolean,
       count(*) FILTER (sent IN ('OBJECT', 'ARRAY')) AS n_nested
FROM mentions JOIN bodies USING (route) GROUP BY route, field, bodies
