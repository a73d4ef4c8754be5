"""Near-duplicate document detection using SimHash fingerprints and pigeonhole blocking.

When fingerprints are split into blocks, two within Hamming distance ``d`` differ in at most ``d``
blocks (Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007). Each
combination of all but ``d`` blocks is used as a join key, and candidate pairs that share a key are
verified by their exact distance.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from cellwave.functions import named
from cellwave.llm.batches import (
    Batches,
    get_group_offsets,
    map_text_batches,
    slice_batches,
    rebatch_by_key,
)
from cellwave.llm.groups import assign_component_ids, union_components
from cellwave.llm.rows import deduplicate_by_id, pack_rows, unpack_rows
from cellwave.llm.sieve import join_sparse_lookup
from cellwave.operators.joins import join_lookup
from cellwave.workspace import materialize

_SHINGLE_BATCH_SIZE = 2**16 - 1


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash fingerprinting and matching.

    Fingerprints are split into ``max_distance + key_blocks`` blocks, and each combination of
    ``key_blocks`` blocks forms a join key: by default 20 keys of about 32 bits. Buckets with more
    than ``bucket_size`` fingerprints are split further. ``key_blocks`` and ``bucket_size`` only
    affect performance, never the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    key_blocks: int = 3
    bucket_size: int = 2048

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < self.n_blocks <= 64:
            raise ValueError("shingles need a word, keys a block, and blocks a bit")
        if self.bucket_size < 2**self.max_distance:
            raise ValueError("bucket_size must be at least 2 ** max_distance")

    @property
    def n_blocks(self) -> int:
        return self.max_distance + self.key_blocks


def cluster_by_simhash(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component. A text shorter than one
    shingle is treated as a single shingle. Null or blank text gets fingerprint zero and is matched
    like any other. Long texts are not truncated, and duplicate rows are preserved. Rows with a null
    id are clustered but never supply the component id. Other columns are ignored, and empty input
    returns an empty result.
    """
    fingerprints = materialize(compute_fingerprints(docs, config), "fingerprints")
    min_ids = fingerprints.groupBy(*named(node="fingerprint")).agg(
        *named(first_id="min(doc_id)")
    )
    nodes = materialize(min_ids, "distinct-fingerprints")
    edges = link_fingerprints(nodes.selectExpr("node AS fingerprint"), config)
    components = assign_component_ids(nodes, edges).selectExpr(
        "node AS fingerprint", "component_id"
    )
    return join_lookup(fingerprints, components, ["fingerprint"]).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns.

    Rows are deduplicated by id first. Rows with a null id are kept.
    """
    docs = deduplicate_by_id(docs, "doc_id")
    duplicate_ids = (
        cluster_by_simhash(docs, config)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    packed = pack_rows(docs, doc_id="doc_id")
    return unpack_rows(
        join_sparse_lookup(packed, materialize(duplicate_ids, "duplicates"), "anti")
    )


def compute_fingerprints(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each ``doc_id`` and its ``fingerprint``, the bitwise majority of its shingle hashes."""

    def fingerprint_texts(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            fingerprints = [
                _compute_simhash(text or b"", config)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": np.array(fingerprints)}
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text")
    return map_text_batches(
        texts, fingerprint_texts, "doc_id bigint, fingerprint bigint"
    )


def link_fingerprints(
    distinct_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect near-duplicate fingerprints.

    The edges give the same connected components as the full set of pairs within ``max_distance``.
    """
    masks = ", ".join(f"{mask}L" for mask in _build_key_masks(config))
    entries = distinct_df.selectExpr(
        "fingerprint", f"explode(array({masks})) AS mask"
    ).selectExpr("xxhash64(mask, fingerprint & mask) AS bucket", "fingerprint")
    small_bucket_dfs = []
    while not (split_masks := _split_skewed_buckets(entries, config)).isEmpty():
        small_bucket_dfs.append(join_lookup(entries, split_masks, ["bucket"], "anti"))
        rebucketed = join_lookup(entries, split_masks, ["bucket"], "inner").selectExpr(
            "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint"
        )
        entries = materialize(rebucketed, "split-buckets")
    buckets = reduce(DataFrame.union, small_bucket_dfs, entries).repartition("bucket")
    verify = partial(_verify_buckets, max_distance=config.max_distance)
    return buckets.sortWithinPartitions("bucket", "fingerprint").mapInArrow(
        verify, "a bigint, b bigint"
    )


def _compute_simhash(text: bytes, config: SimHashConfig) -> np.int64:
    # bytes.lower() and bytes.split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    shingle_size = min(config.shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(config.seed))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hash_batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(hash_batch, np.uint64).view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        n_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0]


def _build_key_masks(config: SimHashConfig) -> list[int]:
    bit_ranges = np.array_split(np.arange(64), config.n_blocks)
    block_masks = [
        sum(1 << bit for bit in bit_range.tolist()) for bit_range in bit_ranges
    ]
    key_masks = [sum(subset) for subset in combinations(block_masks, config.key_blocks)]
    return np.array(key_masks, np.uint64).view(np.int64).tolist()


def _split_skewed_buckets(entries: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return block masks that split each oversized bucket on its varying bits.

    Bits are assigned round-robin to ``max_distance + 1`` blocks, so near duplicates match on at
    least one. Every block contains a varying bit, so each sub-bucket is smaller than its parent.
    """
    n_blocks = config.max_distance + 1
    bucket_stats = entries.groupBy("bucket").agg(
        *named(size="count(*)", varying="bit_or(fingerprint) ^ bit_and(fingerprint)")
    )
    varying_bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    block_bits = f"filter({varying_bits}, (bit, place) -> place % {n_blocks} = block)"
    mask = f"aggregate({block_bits}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    block_masks = bucket_stats.filter(f"size > {config.bucket_size}").selectExpr(
        "bucket",
        f"explode(transform(sequence(0, {n_blocks - 1}), block -> {mask})) AS mask",
    )
    return materialize(block_masks, "finer-blocks")


def _verify_buckets(batches: Batches, max_distance: int) -> Batches:
    for batch in rebatch_by_key(batches, "bucket"):
        fingerprints = batch["fingerprint"].to_numpy()
        bits = fingerprints.view(np.uint64)
        offsets = get_group_offsets(batch["bucket"].to_numpy())
        bucket_end = np.repeat(offsets[1:], np.diff(offsets))
        rows = np.arange(len(fingerprints))
        roots = np.arange(len(fingerprints))
        for step in count(1):
            rows = rows[rows + step < bucket_end[rows]]
            if not len(rows):
                break
            matches = rows[
                np.bitwise_count(bits[rows] ^ bits[rows + step]) <= max_distance
            ]
            union_components(roots, matches, matches + step)
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
        )
