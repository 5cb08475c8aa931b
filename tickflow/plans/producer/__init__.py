"""Named queries for the producer, and their equivalent SQL."""
