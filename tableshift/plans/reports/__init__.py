"""Listings, counts and statistics for monitoring a migration."""
