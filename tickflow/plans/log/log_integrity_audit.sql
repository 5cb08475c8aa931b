WITH messages AS (
    SELECT *, count(DISTINCT log_partition) OVER (PARTITION BY msg_key) > 1 AS is_shared FROM tick_messages
), ticks AS (
    SELECT log_partition, log_offset, coalesce(msg_key, ''::BLOB) <> encode(symbol) AS is_wrong,
           ingest_ts < max(ingest_ts) OVER (PARTITION BY log_partition, symbol ORDER BY log_offset) AS is_behind
    FROM ${log_ticks}
)
SELECT log_partition, count(*) AS n_messages,
       max(log_offset) - min(log_offset) + 1 - count(*) AS n_missing_offsets,
       count(DISTINCT msg_key) FILTER (is_shared AND octet_length(msg_key) > 0) AS n_shared_keys,
       count(*) FILTER (is_wrong) AS n_wrong_key, count(*) FILTER (is_behind) AS n_out_of_order
FROM messages LEFT JOIN ticks USING (log_partition, log_offset) GROUP BY log_partition
