"""Readers and writers: line tables, text files, key-value text output and
the versioned totals table."""
