"""Task-local priority queue, arrays and tables that spill to disk above a memory limit.

Like Spark's own spill files, these files belong to a single task attempt. They are anonymous
temporary files, so the OS reclaims them however the task ends, and a retry starts from scratch.
"""

from __future__ import annotations

import mmap
import tempfile
from array import array
from collections import deque
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa


def allocate_spillable_array(
    length: int, dtype: np.dtype, max_in_memory: int
) -> np.ndarray:
    """Allocate a zero-filled array, memory-mapped if ``length`` exceeds ``max_in_memory``."""
    if length <= max_in_memory:
        return np.zeros(length, dtype)
    with tempfile.TemporaryFile() as spill_file:
        return np.asarray(np.memmap(spill_file, dtype, "w+", shape=length))


def build_spillable_table(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> pa.Table:
    """Build a table from one or more ``batches``, memory-mapped if they exceed ``max_bytes``."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes > max_bytes:
            break
    else:
        return pa.Table.from_batches(buffered)
    with tempfile.TemporaryFile() as spill_file:
        with pa.ipc.new_stream(spill_file, buffered[0].schema) as writer:
            for batch in chain(buffered, batches):
                writer.write_batch(batch)
        spill_file.flush()
        mapped_file = mmap.mmap(spill_file.fileno(), 0, access=mmap.ACCESS_READ)
    return pa.ipc.open_stream(pa.py_buffer(mapped_file)).read_all()


class DiskQueue:
    """A min-priority queue of row blocks, with FIFO order within each priority.

    At most ``max_in_memory`` rows are buffered in memory. Above that limit, each priority's blocks
    are concatenated and spilled to disk as a single block, which also keeps the spill index small.
    """

    def __init__(self, max_in_memory: int):
        self._room = max_in_memory
        self._waiting: dict[int, deque] = {}
        self._spilled: dict[int, array] = {}
        self._file = None

    def __enter__(self) -> DiskQueue:
        return self

    def __exit__(self, *exc_info) -> None:
        if self._file:
            self._file.close()

    def lowest(self) -> int | None:
        """Return the lowest queued priority, or None if the queue is empty."""
        return min(chain(self._waiting, self._spilled), default=None)

    def push(self, priority: int, block: np.ndarray) -> None:
        """Enqueue the rows of ``block``. All blocks must have the same dtype and width."""
        if not len(block):
            return
        self._waiting.setdefault(priority, deque()).append(block.copy())
        self._room, self._row = self._room - len(block), np.dtype(
            (block.dtype, block.shape[1:])
        )
        if self._room < 0:
            self._spill()

    def pop(self, target_rows: float = np.inf) -> np.ndarray:
        """Dequeue the lowest priority's oldest blocks until ``target_rows`` is met or none remain."""
        priority, blocks, num_rows = self.lowest(), [], 0
        for source, pop_block in (
            (self._spilled, self._read),
            (self._waiting, self._take),
        ):
            while priority in source and num_rows < target_rows:
                blocks.append(pop_block(source[priority]))
                num_rows += len(blocks[-1])
                if not source[priority]:
                    del source[priority]
        return np.concatenate(blocks) if len(blocks) > 1 else blocks[0]

    def _spill(self) -> None:
        self._file = self._file or tempfile.TemporaryFile()
        while self._waiting:
            priority, blocks = self._waiting.popitem()
            block = np.ascontiguousarray(np.concatenate(blocks))
            extent = self._file.seek(0, 2), block.nbytes
            self._spilled.setdefault(priority, array("q")).extend(extent)
            self._file.write(block)
            self._room += len(block)

    def _take(self, blocks: deque) -> np.ndarray:
        self._room += len(blocks[0])
        return blocks.popleft()

    def _read(self, extents: array) -> np.ndarray:
        self._file.seek(extents.pop(0))
        return np.frombuffer(self._file.read(extents.pop(0)), self._row)
