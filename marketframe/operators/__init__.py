"""DataFrame operators: ordered series, curve lookups, grouping and positions."""
