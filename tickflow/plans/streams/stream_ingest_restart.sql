WITH ticks AS (
    SELECT *, if(appended_at < TIMESTAMPTZ '2025-03-13 00:00:00Z', 1, 2) AS run_no,
           window_start + INTERVAL 90 SECOND AS closes_at
    FROM ${log_ticks}
), timed AS (
    SELECT *, CASE WHEN max(event_time) FILTER (run_no = 1) OVER () >= closes_at THEN 1
                   WHEN max(event_time) OVER () >= closes_at THEN 2 END AS closing_run
    FROM ticks
), additions AS (
    SELECT run_no, symbol, NULL AS bar FROM timed
    UNION ALL
    SELECT closing_run, symbol, window_start FROM timed WHERE closing_run >= run_no
)
SELECT run_no, symbol, count(*) - count(bar) AS table_rows, count(*) - count(bar) AS lake_rows,
       count(DISTINCT bar) AS bar_rows, count(bar) AS bar_ticks
FROM additions GROUP BY ALL
