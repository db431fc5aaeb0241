"""Readers and writers for source tables, databases, snapshots, stored tables, models and releases."""
