"""Report output partitioned by period."""
