"""Readers: declared-schema table readers and binary container sources."""
