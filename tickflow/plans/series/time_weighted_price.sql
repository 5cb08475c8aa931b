WITH holds AS (
    SELECT symbol, price, epoch_us(event_time) AS since,
           least(lead(epoch_us(event_time)) OVER (PARTITION BY symbol ORDER BY event_time, tick_id),
                 since + 300000000) AS until,
           epoch_us(time_bucket(INTERVAL 1 HOUR, event_time)) AS own_hour
    FROM ${usable_ticks}
), shares AS (
    SELECT *, least(until, hour + 3600000000) - greatest(since, hour) AS micros
    FROM (SELECT *, unnest([own_hour, own_hour + 3600000000]) AS hour FROM holds)
)
SELECT symbol, make_timestamptz(hour) AS hour_start, sum(micros) / 1e6 AS covered_seconds,
       sum(price * micros) / sum(micros) AS weighted_price
FROM shares WHERE micros > 0 GROUP BY ALL
