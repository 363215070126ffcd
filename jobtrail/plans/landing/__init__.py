"""Ingest raw JSON Lines data and keep the stored tables up to date."""
