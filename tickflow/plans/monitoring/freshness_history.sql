WITH checks AS (
    SELECT check_no, check_time, count(tick_id) AS n_recent
    FROM (SELECT range AS check_no, TIMESTAMPTZ '2025-03-12 22:00:00Z' + to_minutes(5 * range) AS check_time
          FROM range(49))
    LEFT JOIN price_ticks ON coalesce(processed_at, event_time) <= check_time
         AND event_time > check_time - INTERVAL 5 MINUTE
    GROUP BY ALL
)
SELECT check_time, n_recent, n_recent > 0 AS is_fresh,
       (check_no - max(if(n_recent > 0, check_no, -1)) OVER (ORDER BY check_no))::INT AS failures_in_a_row
FROM checks
