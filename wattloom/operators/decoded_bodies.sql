-- Validates and types the bodies in `unwrapped`. Gives `decoded` and the valid messages by kind.
declared_fields (route, kind, paths) AS (
    VALUES
        ('temperature', 'INT', [
            'battery', 'linkquality', 'voltage', 'device.applicationVersion',
            'device.hardwareVersion', 'device.manufacturerID', 'device.networkAddress',
            'device.stackVersion', 'device.zclVersion'
        ]),
        ('temperature', 'DOUBLE', ['humidity', 'temperature']),
        ('temperature', 'TIMESTAMP', ['last_seen']),
        ('temperature', 'STRING', [
            'device.dateCode', 'device.friendlyName', 'device.ieeeAddr', 'device.manufacturerName',
            'device.model', 'device.powerSource', 'device.type'
        ]),
        ('temperature', 'OBJECT', ['device']),
        ('meter', 'INT', ['rms_current']),
        ('meter', 'DOUBLE', [
            'apparent_power', 'current_summ_delivered', 'rms_current_max', 'linkquality',
            'available_power', 'warn_d_p_s', 'update.latest_version', 'update.installed_version',
            'device.applicationVersion', 'device.hardwareVersion', 'device.manufacturerID',
            'device.networkAddress', 'device.stackVersion', 'device.zclVersion'
        ]),
        ('meter', 'STRING', [
            'last_seen', 'MOTDETAT', 'mot_d_etat', 'active_register_tier_delivered',
            'current_tarif', 'update_available', 'meter_serial_number', 'update.state',
            'device.dateCode', 'device.friendlyName', 'device.ieeeAddr', 'device.manufacturerName',
            'device.model', 'device.powerSource', 'device.type', 'device.softwareBuildID'
        ]),
        ('meter', 'OBJECT', ['update', 'device']),
        ('power', 'BIGINT', ['currentSummDeliveredWh', 'powerConsumedWh']),
        ('power', 'DOUBLE', ['apparentPower'])
),
documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END::JSON AS doc
    FROM unwrapped
),
sent_fields AS (
    SELECT seq, kind, json_type(doc, '$.' || path) AS sent, doc ->> ('$.' || path) AS text,
           regexp_full_match(text, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') AS is_number
    FROM documents
    JOIN (SELECT route, kind, unnest(paths) AS path FROM declared_fields) USING (route)
),
misfits AS (
    SELECT seq FROM sent_fields
    WHERE sent <> 'NULL' AND NOT coalesce(CASE kind
        WHEN 'OBJECT' THEN sent = 'OBJECT'
        WHEN 'STRING' THEN sent NOT IN ('OBJECT', 'ARRAY')
        WHEN 'DOUBLE' THEN is_number OR text = 'NaN'
        WHEN 'INT' THEN is_number AND TRY_CAST(trunc(TRY_CAST(text AS DOUBLE)) AS INT) IS NOT NULL
        WHEN 'BIGINT' THEN is_number AND TRY_CAST(text AS BIGINT) IS NOT NULL
        ELSE regexp_full_match(text, '-?\d{1,14}') OR (
            regexp_full_match(text, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-]\d\d(:?\d\d)?)')
            AND TRY_CAST(text AS TIMESTAMPTZ) IS NOT NULL
        )
    END, false)
),
decoded AS MATERIALIZED (
    SELECT * REPLACE (CASE
        WHEN reason IS NOT NULL OR route = 'unrouted' THEN reason
        WHEN doc IS NULL THEN 'bad_body'
        WHEN seq IN (SELECT seq FROM misfits) THEN 'bad_field'
    END AS reason)
    FROM documents
),
valid_messages AS MATERIALIZED (
    SELECT *,
           CASE WHEN json_type(doc, '$.device') = 'OBJECT' THEN 0 END AS device_zero,
           CASE WHEN json_type(doc, '$.update') = 'OBJECT' THEN 0 END AS update_zero
    FROM decoded WHERE reason IS NULL
),
devices AS (
    SELECT seq,
           coalesce((doc ->> '$.device.applicationVersion')::DOUBLE, device_zero)
               AS device_application_version,
           doc ->> '$.device.dateCode' AS device_date_code,
           doc ->> '$.device.friendlyName' AS device_friendly_name,
           coalesce((doc ->> '$.device.hardwareVersion')::DOUBLE, device_zero)
               AS device_hardware_version,
           doc ->> '$.device.ieeeAddr' AS device_ieee_addr,
           coalesce((doc ->> '$.device.manufacturerID')::DOUBLE, device_zero)
               AS device_manufacturer_id,
           doc ->> '$.device.manufacturerName' AS device_manufacturer_name,
           doc ->> '$.device.model' AS device_model,
           coalesce((doc ->> '$.device.networkAddress')::DOUBLE, device_zero)
               AS device_network_address,
           doc ->> '$.device.powerSource' AS device_power_source,
           coalesce((doc ->> '$.device.stackVersion')::DOUBLE, device_zero) AS device_stack_version,
           doc ->> '$.device.type' AS device_type,
           coalesce((doc ->> '$.device.zclVersion')::DOUBLE, device_zero) AS device_zcl_version
    FROM valid_messages WHERE route IN ('temperature', 'meter')
),
temperature_messages AS (
    SELECT seq, ts, topic, feed_key AS msg_key,
           trunc(coalesce((doc ->> 'battery')::DOUBLE, 0))::INT AS battery,
           coalesce((doc ->> 'humidity')::DOUBLE, 0) AS humidity,
           coalesce((doc ->> 'temperature')::DOUBLE, 0) AS temperature,
           trunc(coalesce((doc ->> 'linkquality')::DOUBLE, 0))::INT AS linkquality,
           trunc(coalesce((doc ->> 'voltage')::DOUBLE, 0))::INT AS voltage,
           epoch_ms(coalesce(
               TRY_CAST(doc ->> 'last_seen' AS BIGINT),
               epoch_ms(TRY_CAST(doc ->> 'last_seen' AS TIMESTAMPTZ))
           )) AS last_seen,
           devices.* EXCLUDE (seq) REPLACE (
               trunc(device_application_version)::INT AS device_application_version,
               trunc(device_hardware_version)::INT AS device_hardware_version,
               trunc(device_manufacturer_id)::INT AS device_manufacturer_id,
               trunc(device_network_address)::INT AS device_network_address,
               trunc(device_stack_version)::INT AS device_stack_version,
               trunc(device_zcl_version)::INT AS device_zcl_version
           )
    FROM valid_messages JOIN devices USING (seq) WHERE route = 'temperature'
),
temperature_rows AS (
    SELECT seq, ts AS observed_at, msg_key AS room, battery, humidity, temperature,
           linkquality AS link_quality, voltage
    FROM temperature_messages WHERE msg_key IS NOT NULL
),
meter_messages AS (
    SELECT seq, ts, topic, feed_key AS msg_key,
           doc ->> 'meter_serial_number' AS meter_serial_number,
           coalesce((doc ->> 'current_summ_delivered')::DOUBLE, 0) AS current_summ_delivered,
           coalesce((doc ->> 'apparent_power')::DOUBLE, 0) AS apparent_power,
           trunc(coalesce((doc ->> 'rms_current')::DOUBLE, 0))::INT AS rms_current,
           coalesce((doc ->> 'rms_current_max')::DOUBLE, 0) AS rms_current_max,
           coalesce((doc ->> 'available_power')::DOUBLE, 0) AS available_power,
           coalesce((doc ->> 'warn_d_p_s')::DOUBLE, 0) AS warn_d_p_s,
           doc ->> 'current_tarif' AS current_tarif,
           doc ->> 'active_register_tier_delivered' AS active_register_tier_delivered,
           doc ->> 'MOTDETAT' AS motdetat,
           doc ->> 'mot_d_etat' AS mot_d_etat,
           coalesce((doc ->> 'linkquality')::DOUBLE, 0) AS linkquality,
           doc ->> 'last_seen' AS last_seen,
           doc ->> 'update_available' AS update_available,
           coalesce((doc ->> '$.update.latest_version')::DOUBLE, update_zero)
               AS update_latest_version,
           coalesce((doc ->> '$.update.installed_version')::DOUBLE, update_zero)
               AS update_installed_version,
           doc ->> '$.update.state' AS update_state,
           devices.* EXCLUDE (seq),
           doc ->> '$.device.softwareBuildID' AS device_software_build_id
    FROM valid_messages JOIN devices USING (seq) WHERE route = 'meter'
),
power_messages AS (
    SELECT seq, ts AS observed_at, feed_key AS series_key,
           trunc(coalesce((doc ->> 'currentSummDeliveredWh')::DECIMAL(38, 18), 0))::BIGINT
               AS current_summ_delivered,
           trunc(coalesce((doc ->> 'powerConsumedWh')::DECIMAL(38, 18), 0))::BIGINT
               AS power_consumed,
           coalesce((doc ->> 'apparentPower')::DOUBLE, 0) AS apparent_power
    FROM valid_messages WHERE route = 'power'
)
