SELECT snapshot_id, quote_pos, symbol AS key_text, symbol, price, source,
       replace(strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_time,
       floor(epoch_us(fetched_at) / 1000)::BIGINT AS ingest_ts
FROM ${checked_quotes} WHERE reason IS NULL
