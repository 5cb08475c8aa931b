WITH signals AS (
    SELECT b.symbol, b.window_start, b.avg_price, b.avg_price >= arg_min(r.avg_price, r.window_start) AS rising
    FROM ${priced_bars} b JOIN ${priced_bars} r
      ON r.symbol = b.symbol AND r.window_start > b.window_start - INTERVAL 10 MINUTE AND r.window_start <= b.window_start
    GROUP BY b.symbol, b.window_start, b.avg_price),
steps AS (
    SELECT *, lead(avg_price) OVER in_order AS next_price, sum((NOT rising)::INT) OVER in_order AS run
    FROM signals WINDOW in_order AS (PARTITION BY symbol ORDER BY window_start)),
trades AS (
    SELECT symbol, count(*) AS n_held, arg_min(avg_price, window_start) AS bought, arg_max(next_price, window_start) AS sold
    FROM steps WHERE rising AND next_price IS NOT NULL GROUP BY symbol, run),
holding AS (
    SELECT symbol, count(*) - 1 AS n_steps, arg_max(avg_price, window_start) / arg_min(avg_price, window_start) AS hold_growth
    FROM signals GROUP BY symbol)
SELECT symbol, n_steps, coalesce(sum(n_held), 0)::BIGINT AS n_held, count(sold) AS n_trades,
       count(*) FILTER (sold > bought) AS n_wins, coalesce(product(sold / bought), 1) AS strategy_growth, hold_growth
FROM holding LEFT JOIN trades USING (symbol) GROUP BY symbol, n_steps, hold_growth
