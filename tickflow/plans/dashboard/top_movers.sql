WITH moves AS (
    SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, symbol,
           first(price ORDER BY event_time, tick_id) AS first_price,
           last(price ORDER BY event_time, tick_id) AS last_price,
           (last_price - first_price) / first_price * 100 AS pct_change,
           if(pct_change > 0, 'gainer', 'loser') AS side
    FROM ${usable_ticks} GROUP BY hour_start, symbol
)
SELECT hour_start, side,
       (row_number() OVER (PARTITION BY hour_start, side ORDER BY abs(pct_change) DESC, symbol))::INT AS place,
       symbol, first_price, last_price, pct_change
FROM moves WHERE pct_change <> 0 QUALIFY place <= 10
