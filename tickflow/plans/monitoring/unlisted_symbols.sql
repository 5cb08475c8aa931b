SELECT t.symbol, count(*) AS n_ticks, max(event_time) AS last_time, p.symbol AS listed_symbol
FROM (FROM price_ticks ANTI JOIN trading_pairs USING (symbol)) t
LEFT JOIN trading_pairs p ON p.symbol = upper(regexp_replace(t.symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
GROUP BY ALL
