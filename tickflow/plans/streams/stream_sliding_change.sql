SELECT symbol, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS n_ticks,
       first(price ORDER BY event_time, log_partition, log_offset) AS first_price,
       last(price ORDER BY event_time, log_partition, log_offset) AS last_price,
       min(price) AS low_price, max(price) AS high_price,
       (last_price - first_price) / first_price * 100 AS pct_change
FROM (SELECT * REPLACE (window_start - to_minutes(unnest(range(10))) AS window_start)
      FROM ${log_ticks} WHERE isfinite(price) AND price > 0)
GROUP BY symbol, window_start
QUALIFY max(max(event_time)) OVER () >= window_start + INTERVAL 630 SECOND
