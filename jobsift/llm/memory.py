"""Handing memory back when a Python worker is done with a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def releasing(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Release Arrow's unused memory after each task.

    Workers live on for later stages, and Arrow keeps what it has freed. Several large stages
    in a row would otherwise add up in an executor's memory.
    """
    @wraps(run)
    def released(batches: Batches) -> Batches:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return released
