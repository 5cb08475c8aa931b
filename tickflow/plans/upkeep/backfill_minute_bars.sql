SELECT * FROM ${computed_bars}
