SELECT log_partition, log_offset, symbol, price, source, event_time
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, price, source, event_time
                                   ORDER BY log_partition, log_offset) AS copy_no
      FROM ${log_ticks}) l
WHERE copy_no > (SELECT count(*) FROM price_ticks t
                 WHERE t.symbol = l.symbol AND t.price = l.price AND t.event_time = l.event_time
                   AND t.source IS NOT DISTINCT FROM l.source)
