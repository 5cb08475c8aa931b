"""Named queries for the dashboard, and their equivalent SQL."""
