SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC))::INT AS bar_no
FROM minute_bars QUALIFY bar_no <= 30
