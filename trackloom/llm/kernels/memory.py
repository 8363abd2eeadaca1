"""Reduce the memory footprint of reused Python workers, which counts against the executor's memory."""

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Release unused memory held by the allocators back to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
