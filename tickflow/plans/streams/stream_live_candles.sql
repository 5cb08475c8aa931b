SELECT symbol, window_start, first(price ORDER BY event_time, log_partition, log_offset) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY event_time, log_partition, log_offset) AS close_price, count(*) AS n_ticks
FROM ${log_ticks} WHERE isfinite(price) AND price > 0 GROUP BY ALL
