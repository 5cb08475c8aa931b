WITH histories AS (
    SELECT log_partition, log_offset, symbol, event_time, price,
           list(price) OVER (PARTITION BY log_partition, symbol ORDER BY log_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM ${log_ticks} WHERE isfinite(price) AND price > 0
), anchored AS (
    SELECT * EXCLUDE (earlier),
           list_reduce(earlier, lambda anchor, p: if(abs(p - anchor) >= 0.01 * anchor, p, anchor)) AS anchor_price
    FROM histories
)
SELECT *, if(price > anchor_price, 'up', 'down') AS direction
FROM anchored WHERE abs(price - anchor_price) >= 0.01 * anchor_price
