WITH answers AS (
    SELECT view_id, max((t.event_time, tick_id, t.price))[3] AS price, max(t.event_time) AS event_time,
           (min((t.event_time, tick_id, t.price))
                FILTER (t.event_time > viewed_at - to_minutes(lookback_minutes)))[3] AS ref_price
    FROM dashboard_views v LEFT JOIN price_ticks t ON t.symbol = v.symbol AND t.event_time <= viewed_at
    GROUP BY view_id
)
SELECT * EXCLUDE (pct), CASE WHEN isfinite(pct) THEN pct END AS pct_change
FROM (SELECT *, (price - ref_price) / ref_price * 100 AS pct FROM answers)
