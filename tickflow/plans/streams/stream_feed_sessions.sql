WITH flagged AS (
    SELECT symbol, event_time,
           if(event_time <= lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) + INTERVAL 5 MINUTE,
              0, 1) AS starts_session
    FROM ${log_ticks}
), numbered AS (
    SELECT *, sum(starts_session) OVER (PARTITION BY symbol ORDER BY event_time) AS session_no FROM flagged
)
SELECT symbol, min(event_time) AS first_time, max(event_time) AS last_time,
       max(event_time) + INTERVAL 5 MINUTE AS stale_at, count(*) AS n_ticks
FROM numbered GROUP BY symbol, session_no
QUALIFY max(max(event_time)) OVER () >= stale_at + INTERVAL 30 SECOND
