"""Reusable relational operators: HTML extraction, similarity joins, profiling,
histograms, ordering, skew-safe joins, clustering and graph ranking."""
