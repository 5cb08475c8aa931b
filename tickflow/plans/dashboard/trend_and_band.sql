WITH summary AS (
    SELECT symbol, count(*) AS n_ticks,
           first(price ORDER BY event_time, tick_id) AS first_price,
           last(price ORDER BY event_time, tick_id) AS last_price,
           last_price >= first_price AND NOT isnan(last_price) AS rising,
           min(price) FILTER (isfinite(price)) AS low_price,
           max(price) FILTER (isfinite(price)) AS high_price,
           coalesce(nullif((high_price - low_price) * 0.15, 0), high_price * 0.001) AS pad
    FROM price_ticks WHERE event_time > TIMESTAMPTZ '2025-03-13 01:50:00Z' GROUP BY symbol
)
SELECT * EXCLUDE (pad), low_price - pad AS axis_low, high_price + pad AS axis_high FROM summary
