"""Count hashes in a fixed-size table that is safe to broadcast regardless of input size."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.words import chunk_batches
from tillbook.session import task_count

SLOT_BITS = 22

_NUM_SLICES = 128
_SLOTS_PER_SLICE = (1 << SLOT_BITS) // _NUM_SLICES
_SCHEMA = "slice long, counts binary"


def slot_indices(hashes: np.ndarray) -> np.ndarray:
    """Return each hash's slot index in the count table."""
    return (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def count_hashes(
    texts: DataFrame, hash_fn: Callable[[pa.Array], list[np.ndarray]]
) -> np.ndarray:
    """Count the hashes of every ``text`` by slot. Counts are exact up to 16 million.

    Each task builds a partial table, and a second stage sums the tables slice by slice.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << SLOT_BITS, np.float32)
        for chunk in chunk_batches(batches):
            np.add.at(
                table,
                slot_indices(np.concatenate(hash_fn(chunk["text"]))),
                np.float32(1),
            )
        return _compress_slices(enumerate(table.reshape(_NUM_SLICES, -1)))

    coalesced = texts.select("text").coalesce(task_count(texts.sparkSession))
    totals = (
        coalesced.mapInArrow(count_partition, _SCHEMA)
        .repartition("slice")
        .mapInArrow(_sum_slices, _SCHEMA)
    )
    table = np.zeros((_NUM_SLICES, _SLOTS_PER_SLICE), np.float32)
    for slice_id, counts in totals.collect():
        table[slice_id] = _decompress_counts(counts)
    return table.ravel()


def _sum_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_SLOTS_PER_SLICE))
    for batch in batches:
        for slice_id, counts in zip(batch["slice"], batch["counts"]):
            totals[slice_id.as_py()] += _decompress_counts(counts.as_py())
    return _compress_slices(totals.items())


def _compress_slices(
    slices: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for slice_id, counts in slices:
        if counts.any():
            compressed = pa.compress(
                counts.astype(np.float32).tobytes(), "zstd", asbytes=True
            )
            yield pa.record_batch({"slice": [slice_id], "counts": [compressed]})


def _decompress_counts(compressed: bytes) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(compressed, 4 * _SLOTS_PER_SLICE, "zstd"), np.float32
    )
