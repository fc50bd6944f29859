"""Jobs that support legacy and new readers side by side: views, change feeds and ingestion."""
