"""Named queries for fitted models, and their equivalent SQL."""
