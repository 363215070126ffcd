"""Reports on command lines: parsed fields, usage errors, settings, dependencies and lineage."""
