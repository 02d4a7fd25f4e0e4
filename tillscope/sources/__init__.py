"""Readers and writers for logs, reports and stored tables."""
