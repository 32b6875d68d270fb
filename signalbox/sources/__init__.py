"""Readers and writers: CSV logs, JSON feeds, databases, reports and stored tables."""
