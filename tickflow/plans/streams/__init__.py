"""Named queries for the streaming jobs, and their equivalent SQL."""
