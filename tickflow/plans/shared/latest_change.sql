-- Per symbol, the latest tick and its change over the ten minutes before 02:00.
SELECT * EXCLUDE (pct), CASE WHEN isfinite(pct) THEN pct END AS pct_change
FROM (SELECT *, (price - ref_price) / ref_price * 100 AS pct
      FROM (SELECT symbol, coalesce(any_value(display_name), symbol) AS display_name,
                   last(price ORDER BY event_time, tick_id) AS price, max(event_time) AS event_time,
                   first(price ORDER BY event_time, tick_id) FILTER (is_recent) AS ref_price,
                   count(*) FILTER (is_recent) AS n_points
            FROM (SELECT *, event_time > TIMESTAMPTZ '2025-03-13 01:50:00Z' AS is_recent FROM price_ticks)
            LEFT JOIN symbol_labels USING (symbol)
            GROUP BY symbol))
