"""Readers and writers for raw files, staged outputs, feature tables and the run log."""
