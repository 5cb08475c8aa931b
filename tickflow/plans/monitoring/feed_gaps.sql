SELECT symbol, lag(event_time) OVER ticks AS gap_start, event_time AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       lag(price) OVER ticks AS price_before, price AS price_after
FROM price_ticks
WINDOW ticks AS (PARTITION BY symbol ORDER BY event_time, tick_id)
QUALIFY gap_seconds > 60
