"""Kernels that run inside a Spark task on a single size-bounded block of texts."""
