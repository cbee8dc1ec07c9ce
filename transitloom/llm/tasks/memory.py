"""Release unused Python worker memory to the operating system.

Spark reuses Python workers across tasks, and their allocators retain freed memory. An idle worker
would otherwise stay at the peak memory usage of its largest task while other tasks run.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Task = Callable[..., Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Release unused pages from the Arrow memory pool and, where supported, from the C heap."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def releases_memory(task: Task) -> Task:
    """Decorate a task to release unused memory after producing each batch and on completion."""

    @wraps(task)
    def wrapper(*args: object, **kwargs: object) -> Iterator[pa.RecordBatch]:
        for batch in task(*args, **kwargs):
            release_memory()
            yield batch
        release_memory()

    return wrapper
