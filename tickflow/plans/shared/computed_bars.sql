-- One-minute bars of all stored ticks.
SELECT symbol, date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price, count(*) AS n_ticks
FROM price_ticks GROUP BY ALL
