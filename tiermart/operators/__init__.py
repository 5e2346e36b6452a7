"""DataFrame operators: cleansing steps, global numbering, skew-safe lookups, aggregates, checks."""
