"""Data quality jobs: constraint checks, acceptance suites, quality gates and reconciliation."""
