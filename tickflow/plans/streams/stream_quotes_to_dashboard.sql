WITH ticks AS (
    SELECT symbol, price, row_number() OVER (ORDER BY fetched_at, snapshot_id, quote_pos) AS place,
           make_timestamptz(floor(epoch_us(fetched_at) / 1000)::BIGINT * 1000) AS event_time,
           date_trunc('minute', event_time) AS window_start
    FROM ${checked_quotes} WHERE reason IS NULL),
symbols AS (
    SELECT symbol, count(*) AS n_ticks, arg_max(price, place) AS last_price, max(event_time) AS last_time,
           arg_min(price, place) FILTER (event_time > TIMESTAMPTZ '2025-03-13 01:50:00+00') AS first_price,
           count(DISTINCT window_start) FILTER (
               window_start + INTERVAL 90 SECOND <= (SELECT max(event_time) FROM ticks)) AS n_closed
    FROM ticks GROUP BY symbol)
SELECT symbol, n_ticks AS table_rows, n_ticks AS lake_rows, last_price AS price, last_time AS event_time,
       CASE WHEN isfinite(change) THEN change END AS pct_change, least(n_closed, 30) AS n_candles,
       (SELECT count(*) FROM ticks WHERE event_time > TIMESTAMPTZ '2025-03-13 01:55:00+00') AS n_recent
FROM (SELECT *, (last_price - first_price) / first_price * 100 AS change FROM symbols)
