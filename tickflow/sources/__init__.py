"""Storage layer: message logs, tables, the data lake and scratch space."""
