WITH quote_snapshots AS (FROM audit_snapshots), tick_messages AS (FROM audit_messages),
quotes AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, price, source, event_time ORDER BY snapshot_id, quote_pos) AS nth
    FROM (SELECT snapshot_id, quote_pos, symbol, price, source,
                 make_timestamptz(floor(epoch_us(fetched_at) / 1000)::BIGINT * 1000) AS event_time
          FROM ${checked_quotes} WHERE reason IS NULL)),
stored AS (
    SELECT 'log' AS store, symbol, price, source, event_time FROM ${log_ticks}
    UNION ALL SELECT 'table', symbol, price, source, event_time FROM audit_ticks
    UNION ALL SELECT 'lake', symbol, price, source, event_time FROM audit_lake)
SELECT q.snapshot_id, q.quote_pos, q.symbol, q.price, q.source, q.event_time,
       count(*) FILTER (store = 'log') >= nth AS in_log,
       count(*) FILTER (store = 'table') >= nth AS in_table,
       count(*) FILTER (store = 'lake') >= nth AS in_lake,
       CASE WHEN in_table AND in_lake THEN NULL WHEN in_table THEN 'lake' WHEN in_lake THEN 'table'
            WHEN in_log THEN 'ingest' ELSE 'publish' END AS lost_at
FROM quotes q LEFT JOIN stored s
  ON s.symbol = q.symbol AND s.price = q.price AND s.source IS NOT DISTINCT FROM q.source AND s.event_time = q.event_time
GROUP BY q.snapshot_id, q.quote_pos, q.symbol, q.price, q.source, q.event_time, nth
