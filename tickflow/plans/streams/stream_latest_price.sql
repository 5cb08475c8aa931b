SELECT symbol, price, source, event_time, count(*) OVER (PARTITION BY symbol) AS n_ticks
FROM ${log_ticks}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time, log_partition, log_offset) = n_ticks
