SELECT symbol, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price, count(*) AS n_ticks
FROM ${log_ticks} GROUP BY symbol, window_start
QUALIFY max(max(event_time)) OVER () >= window_start + INTERVAL 90 SECOND
