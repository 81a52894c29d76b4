"""Vector transformations: embedding, exact and approximate search, and answer generation from search hits."""
