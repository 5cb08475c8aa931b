SELECT y.symbol, count(*) AS n_pairs, regr_intercept(y.r, x.r) AS alpha, regr_slope(y.r, x.r) AS beta,
       CASE WHEN min(y.r) < max(y.r) THEN regr_r2(y.r, x.r) END AS r_squared
FROM ${returns} y JOIN ${returns} x ON x.window_start = y.window_start
WHERE x.symbol = 'KORVXQD' AND y.symbol <> 'KORVXQD'
GROUP BY y.symbol HAVING count(*) >= 30 AND min(x.r) < max(x.r)
