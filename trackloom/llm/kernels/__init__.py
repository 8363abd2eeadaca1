"""Numerical kernels that run inside Spark tasks, on one bounded batch at a time."""
