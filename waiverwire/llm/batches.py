"""Cutting batches of texts so that a task holds a bounded amount of them at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in runs of about this many characters or ids.
RUN = 1 << 20


def runs(sizes: np.ndarray, most: int = RUN) -> Iterator[slice]:
    """Cut rows of these sizes into runs of about ``most`` in all; a larger row makes a run by itself."""
    groups = np.cumsum(sizes) // most
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]).tolist() if len(sizes) else []
    return (slice(a, b) for a, b in zip(starts, [*starts[1:], len(sizes)]))


def slices(batches: Iterator[pa.RecordBatch], most: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most so many."""
    return (batch.slice(at, most) for batch in batches for at in range(0, batch.num_rows, most))
