SELECT symbol, window_start,
       list_reduce(prices, lambda mean, price: mean + 2 / 13 * (price - mean)) AS fast_avg,
       list_reduce(prices, lambda mean, price: mean + 2 / 27 * (price - mean)) AS slow_avg,
       CASE WHEN fast_avg > slow_avg * 1.0001 THEN 'up' WHEN fast_avg < slow_avg * 0.9999 THEN 'down'
            ELSE 'flat' END AS trend
FROM (SELECT *, list(avg_price) OVER (PARTITION BY symbol ORDER BY window_start) AS prices FROM ${priced_bars})
