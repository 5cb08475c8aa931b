"""Named queries for the message log, and their equivalent SQL."""
