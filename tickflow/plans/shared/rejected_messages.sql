SELECT log_partition, log_offset,
       CASE WHEN symbol IS NULL THEN 'no_symbol' WHEN price IS NULL THEN 'no_price' ELSE 'no_time' END AS reason,
       octet_length(msg_value)::INT AS value_bytes, appended_at
FROM ${log_fields} ANTI JOIN ${log_ticks} USING (log_partition, log_offset)
