"""General DataFrame operators: histories, temporal joins, skew-safe windows and graphs."""
