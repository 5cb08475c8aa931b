SELECT log_partition, reason, count(*) AS n_messages,
       min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM ${rejected_messages} GROUP BY ALL
