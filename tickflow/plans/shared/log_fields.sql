-- Every message with its fields; a field is null if it is missing or mistyped.
SELECT * EXCLUDE (body),
       body IS NOT NULL AS is_object,
       json_extract_string(body, '$.symbol') AS symbol,
       CASE WHEN json_type(body, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(body, '$.price') AS DOUBLE) END AS price,
       json_extract_string(body, '$.source') AS source,
       json_extract_string(body, '$.event_time') AS time_text,
       CASE WHEN json_type(body, '$.ingest_ts') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(body, '$.ingest_ts') AS BIGINT) END AS ingest_ts
FROM ${log_objects}
