-- The latest commit per consumer group and partition.
SELECT consumer_group, log_partition, last(next_offset ORDER BY committed_at, next_offset) AS next_offset
FROM consumer_offsets GROUP BY ALL
