SELECT symbol, window_start, if(NOT isnan(previous), previous, avg_price) AS open_price,
       max_price AS high_price, min_price AS low_price, avg_price AS close_price
FROM (SELECT *, lag(avg_price) OVER (PARTITION BY symbol ORDER BY window_start) AS previous
      FROM ${recent_bars})
