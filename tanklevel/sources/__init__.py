"""Readers and writers: the given tables, the reading store, workbooks and the topic."""
