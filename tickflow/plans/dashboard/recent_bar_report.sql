SELECT symbol, window_start, bar_no,
       round_even(avg_price * 100, 0) / 100 AS avg_price,
       round_even(min_price * 100, 0) / 100 AS min_price,
       round_even(max_price * 100, 0) / 100 AS max_price,
       n_ticks
FROM ${recent_bars}
