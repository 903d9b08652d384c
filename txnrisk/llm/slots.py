"""Count hashed events in tables of fixed size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Slots whose counts travel as one row.
CHUNK = 1 << 16


def count_slots(rows: DataFrame, slots: int, places) -> np.ndarray:
    """How many zeros and ones every slot had: a table (slots, 2) of fixed size.

    `places` gives arrays of 2 * slot + bit for the Arrow batches of a task.
    """
    chunk_size = min(CHUNK, slots)

    def scan(batches):
        counts = np.zeros(slots * 2, dtype=np.int32)
        for at in places(batches):
            np.add.at(counts, at, np.int32(1))
        for chunk, part in enumerate(counts.reshape(-1, chunk_size * 2)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([part.tobytes()])], ["chunk", "counts"])

    def add(batches):
        held, total = None, None
        for batch in batches:
            for chunk, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(part.as_py(), dtype=np.int32)
                if chunk != held:
                    if total is not None:
                        yield summed(held, total)
                    held, total = chunk, np.zeros(chunk_size * 2, dtype=np.int64)
                total += part
        if total is not None:
            yield summed(held, total)

    def summed(chunk, total):
        small = np.minimum(total, np.iinfo(np.int32).max).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([small.tobytes()])], ["chunk", "counts"])

    # One table for every task that runs at a time.
    parts = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism).mapInArrow(scan, "chunk bigint, counts binary")
    totals = parts.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(add, "chunk bigint, counts binary")
    counts = np.zeros((slots // chunk_size, chunk_size * 2), dtype=np.int32)
    for row in totals.toLocalIterator():
        counts[row["chunk"]] = np.frombuffer(row["counts"], dtype=np.int32)
    return counts.reshape(-1, 2)
