SELECT symbol, window_start, count(*) AS n_sources, median(price) AS median_price,
       min(price) AS low_price, max(price) AS high_price
FROM ${source_closes} GROUP BY ALL
