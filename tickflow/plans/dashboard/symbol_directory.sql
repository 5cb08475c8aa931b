SELECT symbol, row_number() OVER (ORDER BY symbol) AS symbol_no,
       coalesce(any_value(display_name), symbol) AS display_name,
       count(*) AS n_ticks, min(event_time) AS first_time, max(event_time) AS last_time
FROM price_ticks LEFT JOIN symbol_labels USING (symbol) GROUP BY symbol
