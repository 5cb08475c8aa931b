SELECT tick_id, symbol, time_bucket(INTERVAL 5 MINUTE, event_time) AS bucket_start, event_time, price
FROM price_ticks WHERE isfinite(price)
WINDOW bucket AS (PARTITION BY symbol, bucket_start)
QUALIFY 1 IN (row_number() OVER (bucket ORDER BY event_time, tick_id),
              row_number() OVER (bucket ORDER BY event_time DESC, tick_id DESC),
              row_number() OVER (bucket ORDER BY price, event_time, tick_id),
              row_number() OVER (bucket ORDER BY price DESC, event_time, tick_id))
