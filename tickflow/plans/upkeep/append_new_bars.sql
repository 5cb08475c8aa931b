SELECT *, false AS appended FROM minute_bars
UNION ALL
SELECT *, true FROM ${computed_bars} ANTI JOIN minute_bars USING (symbol, window_start)
WHERE window_end <= TIMESTAMPTZ '2025-03-13 01:59:30Z'
