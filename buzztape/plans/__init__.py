"""Batch jobs that connect operators to storage: loads, builds, merges and refreshes."""
