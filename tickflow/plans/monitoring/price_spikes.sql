WITH compared AS (
    SELECT *, median(usable) OVER nearby AS median_price, count(usable) OVER nearby AS n_usable
    FROM (SELECT *, CASE WHEN isfinite(price) AND price > 0 THEN price END AS usable FROM price_ticks)
    WINDOW nearby AS (PARTITION BY symbol, time_bucket(INTERVAL 5 MINUTE, event_time))
)
SELECT tick_id, symbol, event_time, price, median_price, if(usable IS NULL, 'unusable', 'spike') AS reason
FROM compared
WHERE usable IS NULL OR (n_usable >= 3 AND abs(price - median_price) > 0.02 * median_price)
