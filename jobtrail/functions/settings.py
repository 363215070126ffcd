"""Expressions over arrays of settings, each a struct with at least a ``key`` and a ``value``."""

from jobtrail.functions.sql import let, literal


def last_assignment_per_key(assignments: str) -> str:
    """Deduplicate assignments by key, keeping the last one. Output order is not guaranteed."""
    deduplicated = let(
        "ranked",
        "sort_array(transform(entries, (entry, pos) -> struct(entry.key, pos, entry)))",
        "filter(ranked, (item, i) -> NOT item.key <=> get(ranked, i + 1).key).entry",
    )
    has_unique_keys = "size(array_distinct(entries.key)) = size(entries)"
    return let(
        "entries", assignments, f"IF({has_unique_keys}, entries, {deduplicated})"
    )


def last_assigned_value(assignments: str, key: str) -> str:
    """Return the last value assigned to ``key``, or null if there is none."""
    return f"try_element_at(filter({assignments}, entry -> entry.key = {literal(key)}), -1).value"


def format_settings(conf: str) -> str:
    """Format a map of settings as ``key=value`` strings, sorted by key."""
    entries = f"sort_array(map_entries({conf}))"
    return f"transform({entries}, entry -> concat(entry.key, '=', entry.value))"
