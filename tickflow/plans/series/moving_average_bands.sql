SELECT b.symbol, b.window_start, b.avg_price, count(*) AS n_bars, avg(f.avg_price) AS moving_avg,
       avg(f.avg_price) - 2 * stddev_pop(f.avg_price) AS lower_band,
       avg(f.avg_price) + 2 * stddev_pop(f.avg_price) AS upper_band
FROM ${priced_bars} b
JOIN ${priced_bars} f ON f.symbol = b.symbol
     AND f.window_start > b.window_start - INTERVAL 30 MINUTE AND f.window_start <= b.window_start
GROUP BY ALL
