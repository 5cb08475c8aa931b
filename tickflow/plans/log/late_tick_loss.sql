WITH ticks AS (
    SELECT symbol, window_start,
           max(ingest_ts) OVER (ORDER BY epoch_us(appended_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - epoch_ms(window_start) - 60000 AS overdue_ms
    FROM ${log_ticks}
)
SELECT wait_seconds, (SELECT count(*) FROM ticks) AS n_ticks, count(symbol) AS n_lost,
       count(DISTINCT (symbol, window_start)) FILTER (symbol IS NOT NULL) AS n_bars_hit
FROM (SELECT unnest([0, 10, 30, 60, 300, 900]) AS wait_seconds)
LEFT JOIN ticks ON overdue_ms >= wait_seconds * 1000
GROUP BY wait_seconds
