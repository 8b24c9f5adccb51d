WITH parsed AS (
    SELECT DISTINCT interaction_id, properties, CASE WHEN json_valid(properties) THEN properties END AS doc
    FROM crm_interactions
)
SELECT interaction_id,
       CASE WHEN properties IS NULL THEN 'missing'
            WHEN json_type(doc) = 'OBJECT' THEN 'ok' ELSE 'broken' END AS json_status,
       CASE WHEN json_type(doc, '$.page') = 'VARCHAR' THEN doc ->> '$.page' END AS page,
       CASE WHEN json_type(doc, '$.device.os') = 'VARCHAR' THEN doc ->> '$.device.os' END AS device_os,
       CASE WHEN json_type(doc, '$.load_ms') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> '$.load_ms' AS BIGINT) END
           AS load_ms
FROM parsed
