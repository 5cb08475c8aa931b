WITH flagged AS (
    SELECT *, if(price = lag(price) OVER feed AND event_time <= lag(event_time) OVER feed + INTERVAL 60 SECOND,
                 0, 1) AS starts_run
    FROM price_ticks WHERE isfinite(price)
    WINDOW feed AS (PARTITION BY symbol, source ORDER BY event_time, tick_id)
), numbered AS (
    SELECT *, sum(starts_run) OVER (PARTITION BY symbol, source ORDER BY event_time, tick_id) AS run_no
    FROM flagged
)
SELECT first(tick_id ORDER BY event_time, tick_id) AS first_tick_id, symbol, source, price,
       min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS n_ticks
FROM numbered GROUP BY symbol, source, price, run_no
HAVING run_end >= run_start + INTERVAL 5 MINUTE
