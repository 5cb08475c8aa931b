SELECT source,
       CASE WHEN event_time > processed_at THEN 'clock_ahead'
            WHEN abs(floor(epoch(processed_at)) - floor(epoch_us(event_time) / 1000)) <= 86400
                THEN 'seconds_for_millis'
            ELSE 'too_old' END AS problem,
       count(*) AS n_ticks, count(DISTINCT symbol) AS n_symbols,
       min(processed_at) AS first_seen, max(processed_at) AS last_seen, min(tick_id) AS first_tick_id
FROM price_ticks
WHERE event_time NOT BETWEEN processed_at - INTERVAL 24 HOUR AND processed_at + INTERVAL 5 SECOND
GROUP BY ALL
