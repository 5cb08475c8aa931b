WITH changes AS (
    SELECT c.*, if(s.symbol IS NULL, 'inserted', 'updated') AS outcome
    FROM ${computed_bars} c LEFT JOIN minute_bars s ON s.symbol = c.symbol AND s.window_start = c.window_start
    WHERE s.n_ticks IS NULL OR s.n_ticks < c.n_ticks
)
SELECT * FROM changes
UNION ALL
SELECT *, 'kept' FROM minute_bars ANTI JOIN changes USING (symbol, window_start)
