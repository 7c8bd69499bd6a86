"""Groups of rows that follow each other in a sorted partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: int = 0) -> Iterator[pa.RecordBatch]:
    """Cut ``batches`` anew, so that rows with the same whole number in column ``key`` stay together."""
    held: list[pa.RecordBatch] = []

    def join() -> pa.RecordBatch:
        return held[0] if len(held) == 1 else pa.concat_batches(held)

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        cut = int(changes[-1]) + 1 if len(changes) else 0
        if cut:
            held.append(batch.slice(0, cut))
            yield join()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield join()
