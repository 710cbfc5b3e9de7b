"""Query patterns that keep partitions balanced under heavy key skew."""
