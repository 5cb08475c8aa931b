WITH minutes AS (
    SELECT start,
           (SELECT count(*) FROM price_ticks WHERE date_trunc('minute', event_time) = start) AS quoted,
           (SELECT count(*) FROM price_ticks WHERE date_trunc('minute', processed_at) = start) AS stored
    FROM range(TIMESTAMPTZ '2025-03-12 22:00:00+00', TIMESTAMPTZ '2025-03-13 02:00:00+00', INTERVAL 1 MINUTE) t(start)
), judged AS (
    SELECT *, CASE WHEN quoted <= avg(quoted) OVER () * 0.1 THEN 'feed_down'
                   WHEN stored <= avg(quoted) OVER () * 0.1 THEN 'storage_stalled' END AS cause
    FROM minutes
), stretches AS (
    SELECT *, epoch(start) / 60 - row_number() OVER (PARTITION BY cause ORDER BY start) AS stretch
    FROM judged WHERE cause IS NOT NULL
)
SELECT cause, min(start) AS outage_start, max(start) + INTERVAL 1 MINUTE AS outage_end,
       sum(quoted)::BIGINT AS n_quoted, sum(stored)::BIGINT AS n_stored
FROM stretches GROUP BY cause, stretch
