"""Readers and writers for the transaction feed, CSV exports and request logs."""
