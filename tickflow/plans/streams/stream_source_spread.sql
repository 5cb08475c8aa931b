WITH means AS (
    SELECT symbol, window_start, avg(price) AS mean
    FROM ${log_ticks} WHERE isfinite(price) AND price > 0 AND source <> ''
    GROUP BY symbol, window_start, source
    QUALIFY max(max(event_time)) OVER () >= window_start + INTERVAL 90 SECOND
)
SELECT symbol, window_start, count(*) AS n_sources, min(mean) AS low_mean, max(mean) AS high_mean,
       max(mean) / min(mean) AS spread_ratio
FROM means GROUP BY ALL HAVING count(*) >= 2
