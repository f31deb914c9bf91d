"""Row-level and grouping operators over the review tables."""
