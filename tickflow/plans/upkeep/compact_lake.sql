-- n_files is the fewest possible, which is exact for folders of up to a million rows.
SELECT dt, symbol, count(*) AS n_ticks, min(event_time) AS first_time, max(event_time) AS last_time,
       ceil(count(*) / 1e6)::BIGINT AS n_files
FROM lake_ticks GROUP BY ALL
