"""Batch jobs that modify stored tables. Each is safe to rerun, even after a partial failure."""
