SELECT symbol, date_trunc('minute', fetched_at) AS window_start,
       date_trunc('minute', fetched_at) + INTERVAL 1 MINUTE AS window_end,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price, count(*) AS n_ticks
FROM ${checked_quotes} WHERE reason IS NULL GROUP BY ALL
