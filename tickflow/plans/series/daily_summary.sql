WITH ticks AS (
    SELECT symbol, price, event_time FROM lake_ticks WHERE event_time < TIMESTAMPTZ '2025-03-12 22:00:00Z'
    UNION ALL
    SELECT symbol, price, event_time FROM price_ticks WHERE event_time >= TIMESTAMPTZ '2025-03-12 22:00:00Z'
), days AS (
    SELECT symbol, (event_time AT TIME ZONE 'UTC')::DATE AS dt,
           first(price ORDER BY event_time, price) AS open_price, max(price) AS high_price,
           min(price) AS low_price, last(price ORDER BY event_time, price) AS close_price,
           avg(price) AS avg_price, count(*) AS n_ticks
    FROM ticks WHERE isfinite(price) AND price > 0 GROUP BY ALL
)
SELECT d.*, (d.close_price - p.close_price) / p.close_price * 100 AS pct_change
FROM days d LEFT JOIN days p ON p.symbol = d.symbol AND p.dt = d.dt - 1
