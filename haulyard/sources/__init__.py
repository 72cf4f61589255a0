"""Readers and writers for source tables, raw JSON Lines files and warehouse tables."""
