SELECT snapshot_id, quote_pos, producer_id, symbol, reason FROM ${checked_quotes} WHERE reason IS NOT NULL
UNION ALL
SELECT snapshot_id, -1, producer_id, NULL, fault FROM ${checked_snapshots} WHERE fault IS NOT NULL
