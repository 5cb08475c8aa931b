WITH ticks AS (
    SELECT *, row_number() OVER history AS place, max(price) OVER history AS peak,
           (peak - price) / peak * 100 AS drawdown
    FROM ${usable_ticks} WINDOW history AS (PARTITION BY symbol ORDER BY event_time, tick_id)
), troughs AS (
    SELECT * FROM ticks QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, place) = 1
)
SELECT w.symbol, w.drawdown AS drawdown_pct, min(t.event_time) FILTER (t.price = w.peak) AS peak_time,
       w.peak AS peak_price, w.event_time AS trough_time, w.price AS trough_price,
       min(t.event_time) FILTER (w.drawdown > 0 AND t.place > w.place AND t.price >= w.peak) AS recovered_at
FROM troughs w JOIN ticks t ON t.symbol = w.symbol GROUP BY ALL
