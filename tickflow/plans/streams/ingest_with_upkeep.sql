SELECT symbol, window_start, count(*) FILTER (event_time >= TIMESTAMPTZ '2025-03-13 00:00:00+00') AS table_rows,
       count(*) AS lake_rows, nullif(count(*) FILTER (is_closed), 0) AS n_ticks, avg(price) FILTER (is_closed) AS avg_price
FROM (SELECT *, max(event_time) OVER () >= window_start + INTERVAL 90 SECOND AS is_closed FROM ${log_ticks})
GROUP BY symbol, window_start
