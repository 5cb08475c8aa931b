SELECT * FROM minute_bars WHERE isfinite(avg_price) AND avg_price > 0
