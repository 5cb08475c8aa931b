"""Named queries for feed health monitoring, and their equivalent SQL."""
