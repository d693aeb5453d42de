"""Batch jobs that read from input paths, write their results and return run reports."""
