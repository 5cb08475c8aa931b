WITH summary AS (
    SELECT g.symbol, lookback_minutes, count(tick_id) AS n_ticks,
           first(price ORDER BY event_time, tick_id) AS ref_price,
           (last(price ORDER BY event_time, tick_id) - ref_price) / ref_price * 100 AS pct_change,
           min(price) FILTER (isfinite(price)) AS low_price,
           max(price) FILTER (isfinite(price)) AS high_price
    FROM (SELECT symbol, unnest(range(1, 61))::INT AS lookback_minutes
          FROM (SELECT DISTINCT symbol FROM price_ticks)) g
    LEFT JOIN price_ticks t ON t.symbol = g.symbol
         AND event_time > TIMESTAMPTZ '2025-03-13 02:00:00Z' - to_minutes(lookback_minutes)
    GROUP BY g.symbol, lookback_minutes
)
SELECT * REPLACE (CASE WHEN isfinite(pct_change) THEN pct_change END AS pct_change) FROM summary
