WITH delivered AS (
    SELECT *, CASE WHEN appended_at < TIMESTAMPTZ '2025-03-13 00:00:00Z' THEN 1
                   WHEN appended_at < TIMESTAMPTZ '2025-03-13 01:30:00Z' THEN 2 ELSE 3 END AS delivery_no
    FROM ${log_ticks}
), fronts AS (
    SELECT delivery_no AS reached_in, max(event_time) AS front FROM delivered GROUP BY ALL
)
SELECT log_partition, log_offset, delivery_no, symbol, price, event_time
FROM delivered SEMI JOIN fronts ON reached_in < delivery_no AND front >= window_start + INTERVAL 90 SECOND
