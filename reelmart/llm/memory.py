"""Limit the memory footprint of Python workers, which Spark reuses across tasks and operators."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa


@contextmanager
def memory_returned() -> Iterator[None]:
    """Release unused memory to the operating system when the block exits.

    Otherwise the Arrow and NumPy allocators each retain their peak allocation, and a worker's footprint grows to
    the combined peaks of all the operators it has run.
    """
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        previous_pool.release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)
