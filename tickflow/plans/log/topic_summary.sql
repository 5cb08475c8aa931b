SELECT log_partition, coalesce(hex(msg_key), '') AS key_hex, nullif(try(decode(msg_key)), '') AS key_text,
       count(*) AS n_messages, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes, max(appended_at) AS last_appended_at
FROM tick_messages GROUP BY ALL
