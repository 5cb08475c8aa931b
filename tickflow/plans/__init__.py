"""Named queries: functions that take ``(spark, data_dir)`` and run one job over a data directory.

Queries treat ``data_dir`` as read-only. A query that writes uses a new warehouse in the session's shared
directory, copies any table it modifies, and returns the result read back from that warehouse. Most
queries have an adjacent ``.sql`` file with equivalent DuckDB SQL; the tests compare the two results.
"""
