"""Memory of Python workers, which outlive their tasks and share an executor with the JVM."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

from kitemart.llm.textblocks import forget_powers


def release_memory() -> None:
    """Give memory that this process has freed back to the system, where its C library can."""
    forget_powers()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def lean_task(work: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """Release memory at the end of each task of a function for ``mapInArrow``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()

    return run


def lean_group(work: Callable[[pa.Table], pa.Table]) -> Callable:
    """Release memory after each group of a function for ``applyInArrow``."""
    def run(table: pa.Table) -> pa.Table:
        out = work(table)
        release_memory()
        return out

    return run
