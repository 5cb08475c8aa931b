SELECT log_partition, log_offset, nullif(try(decode(msg_key)), '') AS key_text,
       octet_length(msg_value)::INT AS value_bytes, is_object, symbol, price, source,
       time_text AS event_time, ingest_ts
FROM ${log_fields}
