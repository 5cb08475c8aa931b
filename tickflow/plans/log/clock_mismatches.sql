WITH clocks AS (
    SELECT *, CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
                   THEN floor(epoch_us(try_cast(time_text AS TIMESTAMPTZ)) / 1000)::BIGINT - ingest_ts
              END AS skew_ms
    FROM ${log_ticks}
)
SELECT log_partition, log_offset, symbol,
       CASE WHEN time_text IS NULL THEN 'missing' WHEN skew_ms IS NULL THEN 'unreadable' ELSE 'skewed' END AS problem,
       skew_ms
FROM clocks WHERE skew_ms IS DISTINCT FROM 0
