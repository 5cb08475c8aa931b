SELECT symbol, n_producers, max(event_time) AS last_time,
       count(*) FILTER (event_time > TIMESTAMPTZ '2025-03-13 01:55:00Z') AS n_recent,
       CASE WHEN n_recent > 0 THEN 'fresh' WHEN last_time IS NULL THEN 'never' ELSE 'stale' END AS status
FROM (SELECT symbol, count(*) AS n_producers FROM ${watchlists} GROUP BY symbol)
LEFT JOIN price_ticks USING (symbol)
GROUP BY symbol, n_producers
