SELECT (event_time AT TIME ZONE 'UTC')::DATE AS dt, symbol, count(*) AS n_ticks, count(source) AS n_with_source,
       min(event_time) AS first_time, max(event_time) AS last_time, min(price) AS min_price, max(price) AS max_price
FROM ${log_ticks} GROUP BY ALL
