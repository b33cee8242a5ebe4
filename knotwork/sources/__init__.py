"""Readers and writers: input tables, edge-list files, text reports and stored tables."""
