"""Sales, customer and basket analytics over the published tables."""
