-- The messages that are valid ticks.
SELECT *, make_timestamptz(ingest_ts * 1000) AS event_time,
       make_timestamptz(ingest_ts // 60000 * 60000000) AS window_start
FROM ${log_fields}
WHERE symbol IS NOT NULL AND price IS NOT NULL AND ingest_ts BETWEEN 0 AND 253402300799999
