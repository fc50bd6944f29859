"""Audits, lookups and key rotation for the encrypted social security number (SSN)."""
