WITH returns AS ${returns}, examples AS (
    SELECT y.*, a.r AS x1, b.r AS x2, y.window_start < TIMESTAMPTZ '2025-03-12 12:00:00Z' AS is_training
    FROM returns y
    JOIN returns a ON a.symbol = y.symbol AND a.window_start = y.window_start - INTERVAL 1 MINUTE
    JOIN returns b ON b.symbol = y.symbol AND b.window_start = y.window_start - INTERVAL 2 MINUTE
), models AS (
    SELECT symbol, avg(r) AS mean_r, avg(x1) AS mean_x1, avg(x2) AS mean_x2,
           var_pop(x1) + 1e-8 / count(*) AS v1, var_pop(x2) + 1e-8 / count(*) AS v2, covar_pop(x1, x2) AS c,
           (v2 * covar_pop(x1, r) - c * covar_pop(x2, r)) / (v1 * v2 - c * c) AS slope1,
           (v1 * covar_pop(x2, r) - c * covar_pop(x1, r)) / (v1 * v2 - c * c) AS slope2
    FROM examples WHERE is_training GROUP BY symbol HAVING count(*) >= 10
)
SELECT symbol, window_start, avg_price AS actual_price,
       previous * exp(mean_r + slope1 * (x1 - mean_x1) + slope2 * (x2 - mean_x2)) AS predicted_price
FROM examples JOIN models USING (symbol) WHERE NOT is_training
