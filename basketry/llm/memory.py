"""Memory of Python workers, which Spark keeps from task to task."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Task = Callable[[Iterator], Iterator]


def frees_memory(task: Task) -> Task:
    """``task``, which then hands its free memory back to the machine.

    Otherwise a worker holds on to what its largest task took, while later stages
    need that memory for themselves.
    """

    @wraps(task)
    def run(frames: Iterator) -> Iterator:
        yield from task(frames)
        pa.default_memory_pool().release_unused()
        libc = ctypes.CDLL(None)
        if hasattr(libc, "malloc_trim"):  # only glibc needs to be told
            libc.malloc_trim(0)

    return run
