-- Every element of the usable snapshots, with the reason why it cannot be published.
SELECT q.*,
       CASE WHEN q.symbol IS NULL THEN 'no_symbol'
            WHEN w.symbol IS NULL THEN 'not_watched'
            WHEN price IS NULL THEN 'bad_price' END AS reason
FROM (SELECT * EXCLUDE (element),
             json_extract_string(element, '$.symbol') AS symbol,
             try_cast(json_extract_string(element, '$.price') AS DOUBLE) AS price
      FROM (SELECT snapshot_id, producer_id, fetched_at, source, unnest(elements) AS element,
                   unnest(range(len(elements)))::INT AS quote_pos
            FROM (SELECT *, try(json_extract(payload, '$[*]')) AS elements
                  FROM ${checked_snapshots} WHERE fault IS NULL))) q
LEFT JOIN ${watchlists} w ON w.producer_id = q.producer_id AND w.symbol = q.symbol
