SELECT symbol, window_start + to_minutes(age_minutes) AS window_start, avg_price AS price, age_minutes
FROM (SELECT *, unnest(range(61))::INT AS age_minutes
      FROM (SELECT *, lead(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS next_start
            FROM ${priced_bars})) b
WHERE age_minutes = 0 OR b.window_start + to_minutes(age_minutes) < next_start
