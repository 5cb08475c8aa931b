SELECT symbol, width_minutes,
       make_timestamptz(floor(epoch(window_start) / 60 / width_minutes)::BIGINT * width_minutes * 60000000)
           AS bucket_start,
       sum(avg_price * n_ticks) / sum(n_ticks) AS avg_price, min(min_price) AS min_price,
       max(max_price) AS max_price, sum(n_ticks)::BIGINT AS n_ticks, count(*) AS n_bars
FROM (SELECT *, unnest([5, 60, 1440]) AS width_minutes FROM minute_bars
      WHERE n_ticks > 0 AND isfinite(avg_price) AND isfinite(min_price) AND isfinite(max_price))
GROUP BY ALL
