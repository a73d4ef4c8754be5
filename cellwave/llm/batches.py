"""Arrow batch utilities for Spark tasks: size-based slicing, rebatching by key and word spans."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2**20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_ROW = 64
_HASH_BASE = 0x9E3779B97F4A7C15


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch. Text ``i`` contains words ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def map_text_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` to rows containing full documents, with a batch size limit.

    Spark's default batches are very large for such rows, and several copies are held off-heap on
    the executor. Sets a 4 MB limit on the session unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, "4m")
    return df.mapInArrow(func, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries into slices with about ``target_bytes`` in ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = np.cumsum(lengths.astype(np.int64) + _BYTES_PER_ROW) // target_bytes
        for start, stop in pairwise(get_group_offsets(slice_ids)):
            yield batch.slice(start, stop - start)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that rows with the same key are in the same batch."""
    pending = []
    for batch in filter(len, batches):
        if pending and pending[0][key][0] == batch[key][-1]:
            pending.append(batch)
            continue
        batch = pa.concat_batches([*pending, batch])
        last_group_start = get_group_offsets(batch[key].to_numpy())[-2]
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    if pending:
        batch, pending = pa.concat_batches(pending), []
        yield batch


def get_group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``keys``, followed by the row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def get_group_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each row, given the group offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_word_spans(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Find the words, delimited by ASCII whitespace, in the output of ``get_utf8_buffer``."""
    in_word = np.pad((data != 0x20) & ((data < 0x09) | (data > 0x0D)), 1)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return WordSpans(starts, ends, np.searchsorted(starts, offsets))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each span of ``values``, in constant time per span."""
    powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    # Scale each span to the last power and back to the first to make its hash position-independent.
    inverse_power = np.uint64(pow(_HASH_BASE, -len(values), 2**64))
    polynomial = (
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(values) - starts]
        * inverse_power
    )
    return _splitmix64_finalize(polynomial + (ends - starts).astype(np.uint64))


def _splitmix64_finalize(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that each output bit depends on every input bit."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)
