"""Readers and writers for line tables, key/value files and results."""
