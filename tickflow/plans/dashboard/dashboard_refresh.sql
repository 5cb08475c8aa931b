SELECT symbol, display_name, price, pct_change, n_points,
       CASE WHEN n_points > 0 THEN price >= ref_price AND NOT isnan(price) END AS rising,
       coalesce(n_candles, 0) AS n_candles, last_close, max(event_time) OVER () AS last_update
FROM ${latest_change}
LEFT JOIN (SELECT symbol, count(*) AS n_candles, first(avg_price ORDER BY bar_no) AS last_close
           FROM ${recent_bars} GROUP BY symbol) USING (symbol)
