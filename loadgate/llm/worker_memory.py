"""Memory of Python workers. They outlive their tasks, and idle ones share an
executor with those at work."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def release_memory() -> None:
    """Return to the system what this process has freed. Arrow and the C
    library would keep much of it for later."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:  # only some C libraries have it
        trim(0)


def releasing(function: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """The function, for ``mapInArrow``, with its memory released after each task."""

    @wraps(function)
    def run(batches: Batches) -> Batches:
        yield from function(batches)
        release_memory()

    return run
