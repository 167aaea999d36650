"""Batch jobs that write to an output folder. Each returns its main table and is safe to rerun."""
