-- One row per producer and normalised watchlist entry.
SELECT DISTINCT producer_id, upper(regexp_replace(entry, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS symbol
FROM (SELECT producer_id, unnest(string_split(watchlist, ',')) AS entry FROM producers)
WHERE symbol <> ''
