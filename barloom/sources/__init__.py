"""Readers and writers for bar, settings, metadata and signal formats."""
