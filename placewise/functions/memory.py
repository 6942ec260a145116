"""Release unused Arrow memory in Python workers between tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

_Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def with_memory_release(func: _Task) -> _Task:
    """Wrap a `mapInArrow` function to release unused Arrow memory when it finishes.

    Workers are reused for different tasks, so each would otherwise retain the peak memory of the
    largest task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return run
