"""Batch jobs that publish tables. Each is safe to rerun or resume after an interruption."""
