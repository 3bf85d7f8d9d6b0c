"""NumPy kernels that run inside a task on one bounded-size block assembled by Spark."""
