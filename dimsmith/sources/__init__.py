"""Readers and writers: declared schemas, extracts, staging, commits, partitions."""
