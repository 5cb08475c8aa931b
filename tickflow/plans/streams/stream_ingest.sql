SELECT symbol, count(*) AS table_rows, count(*) AS lake_rows, count(DISTINCT ingest_ts // 86400000) AS lake_days,
       count(DISTINCT window_start) FILTER (is_closed) AS bar_rows, count(*) FILTER (is_closed) AS bar_ticks
FROM (SELECT *, max(event_time) OVER () >= window_start + INTERVAL 90 SECOND AS is_closed FROM ${log_ticks})
GROUP BY symbol
