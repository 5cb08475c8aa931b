SELECT symbol, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, count(*) AS n_ticks,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM lake_ticks
WHERE symbol IN ('KORVXQD', 'ELZNXQD', '007', 'TAZM/XQD') AND event_time > TIMESTAMPTZ '2025-03-11 12:00:00Z'
GROUP BY ALL
