WITH loads AS (SELECT symbol, coalesce(processed_at, event_time) AS last_stored_at FROM price_ticks)
SELECT view_id, v.symbol, viewed_at, last_stored_at,
       (epoch_us(viewed_at) - epoch_us(last_stored_at)) / 1e6 AS age_seconds
FROM dashboard_views v ASOF LEFT JOIN loads l ON v.symbol = l.symbol AND viewed_at >= last_stored_at
WHERE v.symbol IS NOT NULL AND coalesce(age_seconds >= 300, true)
