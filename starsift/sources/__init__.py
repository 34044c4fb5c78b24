"""Readers and writers: declared-schema scans, table sinks, report export."""
