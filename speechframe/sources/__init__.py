"""Readers and writers: table folders, audio listings, feature tables and snapshots."""
