SELECT view_id, count(price) AS n_ticks, min(price) AS low_price, max(price) AS high_price,
       avg(price) AS avg_price
FROM dashboard_views v
LEFT JOIN ${usable_ticks} t ON t.symbol = v.symbol
     AND event_time > viewed_at - to_minutes(lookback_minutes) AND event_time <= viewed_at
GROUP BY view_id
