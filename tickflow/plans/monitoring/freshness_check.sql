SELECT count(*) FILTER (event_time > TIMESTAMPTZ '2025-03-13 01:55:00Z') AS n_recent,
       n_recent > 0 AS is_fresh, max(event_time) AS last_update
FROM price_ticks
