"""Named table maintenance queries and their SQL statements."""
