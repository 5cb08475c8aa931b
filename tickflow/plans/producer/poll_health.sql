WITH polls AS (
    SELECT *, (epoch_us(fetched_at)
               - lag(epoch_us(fetched_at)) OVER (PARTITION BY producer_id ORDER BY fetched_at)) / 1e6 AS gap
    FROM (SELECT DISTINCT * FROM quote_snapshots)
)
SELECT producer_id, count(snapshot_id) AS n_polls,
       count(snapshot_id) FILTER (http_status IS DISTINCT FROM 200) AS n_failed,
       count(*) FILTER (gap > 2 * poll_seconds) AS n_overdue, max(gap) AS longest_gap_seconds,
       max(fetched_at) FILTER (http_status = 200) AS last_success_at
FROM producers LEFT JOIN polls USING (producer_id) GROUP BY producer_id
