-- Log returns of the bars that follow another by exactly one minute.
SELECT b.symbol, b.window_start, b.avg_price, a.avg_price AS previous, ln(b.avg_price / a.avg_price) AS r
FROM ${priced_bars} a
JOIN ${priced_bars} b ON b.symbol = a.symbol AND b.window_start = a.window_start + INTERVAL 1 MINUTE
