"""Readers and writers for input tables, CSV files and incrementally updated tables."""
