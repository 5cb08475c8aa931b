SELECT *, lag(next_offset) OVER (PARTITION BY consumer_group, log_partition ORDER BY committed_at)
              AS previous_offset,
       previous_offset - next_offset AS n_offsets
FROM (SELECT consumer_group, log_partition, committed_at, max(next_offset) AS next_offset
      FROM consumer_offsets GROUP BY ALL)
QUALIFY next_offset < previous_offset
