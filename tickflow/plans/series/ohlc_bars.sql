SELECT symbol, date_trunc('minute', event_time) AS window_start,
       first(price ORDER BY event_time, tick_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY event_time, tick_id) AS close_price, count(*) AS n_ticks
FROM ${usable_ticks} GROUP BY ALL
