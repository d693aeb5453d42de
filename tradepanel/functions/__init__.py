"""Row-level column expressions and helpers for Arrow batches."""
