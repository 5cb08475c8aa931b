WITH stored AS (SELECT symbol, price, source, event_time FROM price_ticks),
archived AS (SELECT symbol, price, source, event_time FROM lake_ticks WHERE event_time IS NOT NULL),
sorted AS (
    SELECT *, 'both' AS place FROM (FROM stored INTERSECT ALL FROM archived)
    UNION ALL SELECT *, 'table' FROM (FROM stored EXCEPT ALL FROM archived)
    UNION ALL SELECT *, 'lake' FROM (FROM archived EXCEPT ALL FROM stored)
)
SELECT symbol, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
       count(*) FILTER (place = 'both') AS in_both, count(*) FILTER (place = 'table') AS only_in_table,
       count(*) FILTER (place = 'lake') AS only_in_lake
FROM sorted GROUP BY ALL
