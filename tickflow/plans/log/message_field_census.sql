WITH fields AS (
    SELECT appended_at, unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind
    FROM ${log_objects}
), census AS (
    SELECT field_name,
           CASE WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
           count(*) AS n_messages, min(appended_at) AS first_seen, max(appended_at) AS last_seen
    FROM fields GROUP BY ALL
)
SELECT *, (json_type = 'string' AND field_name IN ('symbol', 'source', 'event_time'))
          OR (json_type = 'number' AND field_name IN ('price', 'ingest_ts')) AS expected
FROM census
