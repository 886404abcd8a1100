"""An external-memory priority queue that spills all but its lowest priorities to disk."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyarrow import fs

# Maximum number of values returned by a single pop.
MAX_POP = 1 << 15


class SpillQueue:
    """A queue of non-negative 64-bit values with distinct priorities ``0 .. size - 1``, popped in that order.

    The priority range is divided into pages. The current page is an in-memory array; pushes to later pages
    are buffered and spilled as runs, each read once, sequentially, when its page is loaded.
    Memory usage therefore depends only on ``page_size``. ``store`` is a writable directory for spill files.
    """

    def __init__(self, size: int, page_size: int, store: fs.FileSystem) -> None:
        self._size = size
        self._page_size = page_size
        self._store = store
        self._page_starts = np.arange(0, size + page_size, page_size)
        self._buffers: dict[int, list[np.ndarray]] = defaultdict(list)
        self._runs: dict[int, list[str]] = defaultdict(list)
        self._buffered, self._look_ahead = 0, MAX_POP
        self._open(0)

    def push(self, priorities: np.ndarray, values: np.ndarray) -> None:
        """Add values to the queue. Priorities must be ascending and not yet popped."""
        if not len(priorities) or priorities[-1] < self._base + self._page_size:
            self._slots[priorities - self._base] = values
            return
        page_offsets = priorities.searchsorted(self._page_starts).tolist()
        for page, (start, end) in enumerate(zip(page_offsets, page_offsets[1:])):
            if page == self._page:
                self._slots[priorities[start:end] - self._base] = values[start:end]
            elif start < end:
                self._buffers[page].append(
                    np.stack([priorities[start:end], values[start:end]])
                )
                self._buffered += end - start
        if 4 * self._buffered > self._page_size:
            self._spill()

    def pop(self) -> np.ndarray:
        """Pop the next batch of values with consecutive priorities, or an empty array once the queue is exhausted."""
        if self._next == len(self._slots) and self._base + self._next < self._size:
            self._open(self._page + 1)
        batch = self._slots[self._next : self._next + self._look_ahead]
        if len(batch) and batch[first_gap := batch.argmin()] < 0:
            batch = batch[:first_gap]
        self._next += len(batch)
        self._look_ahead = min(MAX_POP, 4 * len(batch) + 2048)
        return batch

    def _spill(self) -> None:
        for page, buffers in self._buffers.items():
            self._runs[page].append(uuid.uuid4().hex)
            with self._store.open_output_stream(self._runs[page][-1]) as stream:
                stream.write(np.concatenate(buffers, axis=1).ravel().view(np.uint8))
        self._buffers.clear()
        self._buffered = 0

    def _open(self, page: int) -> None:
        self._page, self._base, self._next = page, page * self._page_size, 0
        self._slots = np.full(min(self._page_size, self._size - self._base), -1)
        for priorities, values in self._waiting(page):
            self._slots[priorities - self._base] = values

    def _waiting(self, page: int) -> Iterator[np.ndarray]:
        yield from self._buffers.pop(page, ())
        for filename in self._runs.pop(page, ()):
            with self._store.open_input_stream(filename) as stream:
                yield np.frombuffer(stream.read(), np.int64).reshape(2, -1)
            self._store.delete_file(filename)


@contextmanager
def temp_spill_dir(parent: str) -> Iterator[fs.FileSystem]:
    """Create a spill directory under the URI ``parent``, private to one task attempt and deleted on exit."""
    file_system, path = fs.FileSystem.from_uri(f"{parent}/spill-{uuid.uuid4().hex}")
    file_system.create_dir(path)
    try:
        yield fs.SubTreeFileSystem(path, file_system)
    finally:
        file_system.delete_dir(path)
