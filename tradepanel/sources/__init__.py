"""Readers and writers. Paths may refer to any file system accessible to Spark."""
