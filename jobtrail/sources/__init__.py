"""Readers for the record tables and writers for results."""
