WITH marked AS (
    SELECT log_partition, log_offset, symbol,
           coalesce(next_offset, min(log_offset) OVER (PARTITION BY log_partition)) AS start_offset
    FROM tick_messages
    LEFT JOIN ${log_ticks} USING (log_partition, log_offset)
    LEFT JOIN (FROM ${positions} WHERE consumer_group = 'tick_loader') USING (log_partition)
)
SELECT log_partition, start_offset, count(*) FILTER (log_offset >= start_offset) AS n_messages,
       count(symbol) FILTER (log_offset >= start_offset) AS n_ticks,
       coalesce(max(log_offset) FILTER (log_offset >= start_offset) + 1, start_offset) AS next_offset
FROM marked GROUP BY log_partition, start_offset
