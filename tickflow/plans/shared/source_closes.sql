SELECT symbol, date_trunc('minute', event_time) AS window_start, source,
       last(price ORDER BY event_time, tick_id) AS price
FROM ${usable_ticks} WHERE source <> '' GROUP BY ALL
