"""Named queries for price series, and their equivalent SQL."""
