WITH RECURSIVE links AS MATERIALIZED (
    SELECT symbol, unnest([base_asset, quote_asset]) AS asset, unnest([quote_asset, base_asset]) AS neighbour,
           unnest([rate, 1 / rate]) AS factor
    FROM trading_pairs
    JOIN (SELECT symbol, last(price ORDER BY event_time, tick_id) AS rate FROM ${usable_ticks} GROUP BY symbol)
    USING (symbol)
), valued(asset, hops, via_symbol, value_in_xqd) USING KEY (asset) AS (
    SELECT 'XQD', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT l.asset, min(v.hops) + 1, min(l.symbol), first(factor * v.value_in_xqd ORDER BY l.symbol)
    FROM valued v JOIN links l ON l.neighbour = v.asset
    WHERE l.asset NOT IN (SELECT asset FROM recurring.valued)
    GROUP BY l.asset
)
SELECT * FROM (SELECT DISTINCT unnest([base_asset, quote_asset]) AS asset FROM trading_pairs)
LEFT JOIN valued USING (asset)
