"""Readers and writers: raw feeds, JSON lines, committed tables."""
