SELECT DISTINCT symbol, price, source, event_time FROM ${log_ticks}
