"""Load, sync and read tables partitioned by year or by key."""
