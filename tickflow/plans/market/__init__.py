"""Named queries for market-wide analytics, and their equivalent SQL."""
