"""Spark SQL expression builders.

These functions take and return SQL strings. Spark parses a SQL expression in one call, whereas
building the same tree from ``Column`` objects requires a JVM round trip per node.
"""
