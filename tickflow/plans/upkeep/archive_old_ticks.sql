WITH added AS (
    SELECT symbol, price, source, event_time FROM price_ticks WHERE event_time < TIMESTAMPTZ '2025-03-13 00:00:00Z'
    EXCEPT ALL
    SELECT symbol, price, source, event_time FROM lake_ticks
), afterwards AS (
    SELECT symbol, event_time, 'lake' AS place FROM lake_ticks
    UNION ALL SELECT symbol, event_time, 'added' FROM added
    UNION ALL SELECT symbol, event_time, 'table' FROM price_ticks WHERE event_time >= TIMESTAMPTZ '2025-03-13 00:00:00Z'
)
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS dt, symbol, count(*) FILTER (place <> 'table') AS lake_rows,
       count(*) FILTER (place = 'table') AS table_rows, count(*) FILTER (place = 'added') AS rows_added
FROM afterwards GROUP BY ALL
