-- Every distinct snapshot, with the reason why it is unusable as a whole.
SELECT DISTINCT s.*, p.source,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed_poll'
            WHEN p.producer_id IS NULL THEN 'unknown_producer'
            WHEN try(json_type(payload)) IS DISTINCT FROM 'ARRAY' THEN 'bad_payload' END AS fault
FROM quote_snapshots s LEFT JOIN producers p ON p.producer_id = s.producer_id
