SELECT view_id, bar_no, window_start,
       coalesce(nullif(lead(avg_price) OVER (PARTITION BY view_id ORDER BY bar_no), 'NaN'), avg_price) AS open_price,
       max_price AS high_price, min_price AS low_price, avg_price AS close_price, n_ticks
FROM (SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY window_start DESC)::INT AS bar_no
      FROM dashboard_views JOIN minute_bars USING (symbol) WHERE window_end <= viewed_at - INTERVAL 30 SECOND)
WHERE bar_no <= 30
