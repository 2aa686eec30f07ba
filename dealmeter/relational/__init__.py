"""Domain-independent joins, windows and aggregations that handle data skew."""
