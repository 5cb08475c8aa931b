SELECT producer_id, symbol, count(DISTINCT snapshot_id) AS n_snapshots, max(fetched_at) AS last_quoted_at
FROM ${watchlists} LEFT JOIN ${checked_quotes} USING (producer_id, symbol)
GROUP BY ALL
