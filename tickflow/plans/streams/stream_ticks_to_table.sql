SELECT log_partition, log_offset, symbol, price, source, event_time, ingest_ts FROM ${log_ticks}
