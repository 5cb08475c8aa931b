WITH compared AS (
    SELECT *, median(price) OVER minute AS middle FROM ${source_closes}
    WINDOW minute AS (PARTITION BY symbol, window_start) QUALIFY count(*) OVER minute > 1
), gaps AS (
    SELECT source, date_trunc('hour', window_start) AS hour_start, count(*) AS n,
           avg(abs(price - middle) / middle * 100) AS mean_gap_pct
    FROM compared GROUP BY ALL
), volumes AS (
    SELECT source, date_trunc('hour', event_time) AS hour_start, count(*) AS n_ticks,
           count(DISTINCT symbol) AS n_symbols,
           count(*) FILTER (NOT (isfinite(price) AND price > 0)) AS n_unusable,
           count(*) FILTER (epoch_us(processed_at) - epoch_us(event_time) > 60000000) AS n_late
    FROM price_ticks GROUP BY ALL
)
SELECT volumes.*, coalesce(n, 0) AS n_compared, mean_gap_pct
FROM volumes LEFT JOIN gaps USING (source, hour_start)
