WITH bars AS ${priced_bars}, ratios AS (
    SELECT p.symbol, b.symbol AS base_symbol, q.symbol AS quote_symbol,
           pb.avg_price * qb.avg_price / bb.avg_price AS ratio
    FROM trading_pairs p
    JOIN trading_pairs b ON b.base_asset = p.base_asset AND b.quote_asset = 'XQD'
    JOIN trading_pairs q ON q.base_asset = p.quote_asset AND q.quote_asset = 'XQD'
    JOIN bars pb ON pb.symbol = p.symbol
    JOIN bars bb ON bb.symbol = b.symbol AND bb.window_start = pb.window_start
    JOIN bars qb ON qb.symbol = q.symbol AND qb.window_start = pb.window_start
    WHERE p.base_asset <> 'XQD' AND p.quote_asset <> 'XQD'
)
SELECT symbol, base_symbol, quote_symbol, count(*) AS n_minutes, avg(ratio) AS mean_ratio,
       min(ratio) AS min_ratio, max(ratio) AS max_ratio, count(*) FILTER (ratio > 1.001 OR ratio < 0.999) AS n_wide
FROM ratios GROUP BY ALL
