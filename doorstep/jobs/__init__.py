"""Batch jobs that write to the given paths. Each is safe to rerun after an interruption."""
