"""Flatten landed responses and keyed files into records, separating out invalid ones as rejects."""
