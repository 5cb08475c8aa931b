SELECT symbol, window_start,
       CASE WHEN s.window_end IS NULL THEN 'missing'
            WHEN c.window_end IS NULL THEN 'orphan'
            WHEN s.n_ticks = c.n_ticks AND s.min_price = c.min_price AND s.max_price = c.max_price
             AND (s.avg_price = c.avg_price
                  OR (isfinite(c.avg_price) AND abs(s.avg_price - c.avg_price) <= 1e-9 * abs(c.avg_price)))
            THEN 'match' ELSE 'differs' END AS status,
       s.n_ticks AS stored_ticks, c.n_ticks AS computed_ticks
FROM minute_bars s FULL JOIN ${computed_bars} c USING (symbol, window_start)
WHERE window_start >= TIMESTAMPTZ '2025-03-12 22:00:00Z'
