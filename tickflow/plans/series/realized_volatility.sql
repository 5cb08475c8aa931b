SELECT symbol, time_bucket(INTERVAL 1 HOUR, window_start) AS hour_start, count(*) AS n_returns,
       sqrt(sum(r * r)) AS volatility, max(abs(r)) AS largest_move
FROM ${returns} GROUP BY ALL
