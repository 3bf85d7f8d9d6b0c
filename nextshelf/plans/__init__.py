"""Batch jobs that read tables by path, validate them, run operators and publish the results."""
