SELECT tick_id, symbol, price, source, event_time, processed_at, count(*) OVER kind AS n_copies
FROM price_ticks
WINDOW kind AS (PARTITION BY symbol, price, source, event_time)
QUALIFY tick_id = min(tick_id) OVER kind
