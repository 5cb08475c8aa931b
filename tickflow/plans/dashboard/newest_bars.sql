SELECT (row_number() OVER (ORDER BY window_start DESC, symbol))::INT AS bar_no, *
FROM minute_bars QUALIFY bar_no <= 10
