SELECT * FROM price_ticks WHERE isfinite(price) AND price > 0
