"""Query plan utilities for scalable joins, ordering and iteration on large, skewed data."""
