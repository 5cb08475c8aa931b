SELECT consumer_group, log_partition, next_offset,
       count(*) FILTER (coalesce(log_offset >= next_offset, true)) AS n_unread,
       min(appended_at) FILTER (coalesce(log_offset >= next_offset, true)) AS oldest_unread_at
FROM (SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM consumer_offsets)) AS consumer_group
      FROM tick_messages)
LEFT JOIN ${positions} USING (consumer_group, log_partition)
GROUP BY ALL
