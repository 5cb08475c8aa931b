WITH checked AS (
    SELECT symbol, window_start, unnest([
        CASE WHEN window_start <> date_trunc('minute', window_start) THEN 'off_minute' END,
        CASE WHEN window_end <> window_start + INTERVAL 1 MINUTE THEN 'bad_width' END,
        CASE WHEN avg_price + min_price + max_price + n_ticks IS NULL THEN 'null_measure' END,
        CASE WHEN NOT finite THEN 'not_finite' END,
        CASE WHEN n_ticks <= 0 THEN 'no_ticks' END,
        CASE WHEN finite AND min_price > max_price THEN 'inverted_range' END,
        CASE WHEN finite AND min_price <= max_price
              AND greatest(min_price - avg_price, avg_price - max_price) > 1e-9 * abs(avg_price)
             THEN 'mean_outside' END]) AS violation
    FROM (SELECT *, isfinite(avg_price) AND isfinite(min_price) AND isfinite(max_price) AS finite FROM minute_bars)
)
SELECT * FROM checked WHERE violation IS NOT NULL
