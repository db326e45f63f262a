"""Batch jobs that persist their results and can be safely rerun after an interruption."""
