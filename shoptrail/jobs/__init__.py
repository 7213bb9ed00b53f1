"""Batch jobs that modify a warehouse: loads, rebuilds and repairs."""
