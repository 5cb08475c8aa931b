SELECT tick_id, row_number() OVER (ORDER BY event_time, tick_id) AS point_no, event_time, price
FROM price_ticks
WHERE symbol = 'KORVXQD' AND event_time > TIMESTAMPTZ '2025-03-13 01:50:00Z'
