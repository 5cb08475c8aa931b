SELECT window_start, count(*) AS n_symbols, count(*) FILTER (r > 1e-12) AS n_rising,
       count(*) FILTER (r < -1e-12) AS n_falling, 100 * exp(sum(avg(r)) OVER (ORDER BY window_start)) AS index_level
FROM ${returns} GROUP BY window_start
