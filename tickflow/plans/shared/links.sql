-- Pairs of symbols with strongly correlated returns.
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_common, corr(a.r, b.r) AS correlation
FROM ${returns} a JOIN ${returns} b ON a.window_start = b.window_start AND a.symbol < b.symbol
GROUP BY ALL
HAVING count(*) >= 30 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r) AND corr(a.r, b.r) >= 0.7
