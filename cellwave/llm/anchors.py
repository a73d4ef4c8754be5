"""Find anchors: positions where a document may share a near-duplicate passage with an earlier one.

Every shingle is a seed. In a large corpus many seeds match by chance, so a candidate must also
match on a flank: a few adjacent words, with at most one edit. Every passage has such a seed (see
``PassageRule.has_wing``). Only these seeds are shuffled with their context and compared with all
earlier contexts of the same seed (see ``contexts``).
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from cellwave.functions import named
from cellwave.llm.batches import (
    Batches,
    get_group_offsets,
    get_group_indices,
    map_text_batches,
    slice_batches,
    get_utf8_buffer,
    rebatch_by_key,
)
from cellwave.llm.chaining import CONTEXT_WORDS
from cellwave.llm.contexts import ASKING, RESUMING, SOURCE, select_sources
from cellwave.llm.passage_rule import PassageRule
from cellwave.operators.reshape import union_by_name
from cellwave.operators.sizing import estimated_bytes, has_many_splits
from cellwave.workspace import materialize, release

# Shuffle large tables in several passes, each over a subset of the seeds, to limit peak disk usage.
_NUM_PASSES = 4
_WORDS_PER_BUCKET = 2**19
# Number of words stored on each side of a seed occurrence, as one hash byte per word.
_FLANK_WORDS = 4
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("open", "?"),
        *((name, "<u4") for name in ("seed", "before", "left", "right")),
    ]
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_anchors(docs_df: DataFrame, rule: PassageRule) -> DataFrame:
    """Materialize exact matches from ``start`` to ``end``, offset by ``shift`` words in the source.

    ``docs_df`` has ``doc_id``, ``words`` (packed 32-bit hashes) and ``known`` (known duplicate
    spans). Seeds within known spans can serve as sources, but need no source lookup themselves.
    """
    docs_df = materialize(docs_df, "words")
    n_passes = _NUM_PASSES if has_many_splits(docs_df) else 1
    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(
        parallelism, estimated_bytes(docs_df) // (4 * _WORDS_PER_BUCKET * n_passes)
    )
    pass_configs = [
        {"rule": rule, "turn": pass_idx, "n_passes": n_passes}
        for pass_idx in range(n_passes)
    ]

    occurrence_dfs = []
    for pass_config in pass_configs:
        bucket_fn = partial(_bucket_seeds, n_buckets=n_buckets, **pass_config)
        buckets_df = map_text_batches(
            docs_df, bucket_fn, "bucket bigint, places binary"
        ).repartition("bucket")
        occurrences_df = buckets_df.sortWithinPartitions("bucket").mapInArrow(
            partial(_find_shared_occurrences, rule=rule),
            "doc_id bigint, start int, role tinyint",
        )
        occurrence_dfs.append(materialize(occurrences_df, "shared-places"))
    marks_df = (
        union_by_name(*occurrence_dfs)
        .groupBy("doc_id")
        .agg(*named(marks="collect_list(start * 4L + role)"))
    )
    marked_docs_df = materialize(
        docs_df.drop("known").join(marks_df, "doc_id"), "marked-words"
    )
    release(docs_df, *occurrence_dfs)

    anchor_dfs = []
    for pass_config in pass_configs:
        schema = "seed bigint, doc_id bigint, start int, role tinyint, context binary"
        contexts_df = map_text_batches(
            marked_docs_df, partial(_extract_contexts, **pass_config), schema
        )
        sorted_df = contexts_df.repartition("seed").sortWithinPartitions(
            "seed", "doc_id", "start"
        )
        schema = "doc_id bigint, source_id bigint, shift int, start int, end int"
        matches_df = sorted_df.mapInArrow(partial(select_sources, rule=rule), schema)
        anchor_dfs.append(materialize(matches_df, "anchors"))
    anchors_df = materialize(union_by_name(*anchor_dfs), "anchors")
    release(marked_docs_df, *anchor_dfs)
    return anchors_df


def _compute_seeds(
    batch: pa.RecordBatch, seed_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's word hashes, its document offsets, and the seed hash at each word."""
    buffer, byte_offsets = get_utf8_buffer(batch["words"])
    words = buffer.view("<u4")
    seeds = np.zeros(len(words), np.uint64)
    for shifted_words in (words[n:] for n in range(seed_size)):
        seeds[: len(shifted_words)] += shifted_words
        seeds *= _HASH_MULTIPLIER
    return words, byte_offsets // 4, seeds


def _partition_seeds(seeds: np.ndarray, n_partitions: int) -> np.ndarray:
    """Partition seeds by their high 32 bits, leaving the low 32 bits to distinguish them."""
    return ((seeds >> 32) * n_partitions >> 32).view(np.int64)


def _pad_documents(
    values: np.ndarray, doc_offsets: np.ndarray, pad_width: int
) -> np.ndarray:
    """Pad per-word ``values`` with ``pad_width`` zeros before, between and after the documents."""
    return np.insert(values, np.repeat(doc_offsets, pad_width), 0)


def _pack_rows(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Pack the rows between each pair of consecutive ``row_offsets`` into one binary value."""
    byte_offsets = (row_offsets * values.strides[0]).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(row_offsets) - 1, buffers)


def _bucket_seeds(
    batches: Batches, rule: PassageRule, turn: int, n_passes: int, n_buckets: int
) -> Batches:
    """Pack seed occurrences by bucket, which is far cheaper to shuffle than one row per word."""
    seed_size = rule.anchor_words
    for batch in slice_batches(batches, "words"):
        words, doc_offsets, seeds = _compute_seeds(batch, seed_size)
        doc_idx, is_unmatched = get_group_indices(doc_offsets), np.ones(
            len(words) + seed_size, bool
        )
        for offset, spans in zip(doc_offsets, batch["known"].to_pylist()):
            for span in spans or ():
                is_unmatched[offset + span["start"] : offset + span["end"]] = False
        needs_source = np.logical_or.reduce(
            [is_unmatched[n : n + len(words)] for n in range(seed_size)]
        )
        positions = np.flatnonzero(_partition_seeds(seeds, n_passes) == turn)
        positions = positions[
            positions + seed_size <= doc_offsets[doc_idx[positions] + 1]
        ]
        if not len(positions):
            continue
        sorted_keys = np.sort(
            _partition_seeds(seeds[positions], n_passes * n_buckets) << 32 | positions
        )
        bucket_ids = sorted_keys >> 32
        positions = sorted_keys & 0xFFFFFFFF
        doc_idx = doc_idx[positions]
        occurrences = np.empty(len(positions), _OCCURRENCE_DTYPE)
        occurrences["seed"], occurrences["open"] = (
            seeds[positions],
            needs_source[positions],
        )
        occurrences["doc_id"], occurrences["start"] = (
            batch["doc_id"].to_numpy()[doc_idx],
            positions - doc_offsets[doc_idx],
        )
        is_start = (occurrences["start"] == 0) | (
            needs_source[positions] & ~needs_source[positions - 1]
        )
        occurrences["before"] = np.where(is_start, 0, words[positions - 1])
        word_bytes = _pad_documents(
            np.maximum(words.astype(np.uint8), 1), doc_offsets, _FLANK_WORDS
        )
        flanks = sliding_window_view(word_bytes, _FLANK_WORDS).view("<u4")[:, 0]
        # Runs of a repeated word align at any offset, so all their occurrences get the same flanks.
        is_run = np.logical_and.reduce(
            [words == np.roll(words, -n) for n in range(seed_size)]
        )[positions]
        for side, offset in (("left", 0), ("right", _FLANK_WORDS + seed_size)):
            occurrences[side] = np.where(
                is_run, 0xFFFFFFFF, flanks[positions + _FLANK_WORDS * doc_idx + offset]
            )
        bucket_offsets = get_group_offsets(bucket_ids)
        yield pa.record_batch(
            {
                "bucket": bucket_ids[bucket_offsets[:-1]],
                "places": _pack_rows(occurrences, bucket_offsets),
            }
        )


def _find_shared_occurrences(batches: Batches, rule: PassageRule) -> Batches:
    """Yield occurrences whose seed and flank match across documents, each with its search role."""
    flank_size = max(filter(rule.has_wing, range(_FLANK_WORDS)), default=0)
    for batch in rebatch_by_key(batches, "bucket"):
        occurrences = get_utf8_buffer(batch["places"])[0].view(_OCCURRENCE_DTYPE)
        sorted_keys = np.sort(
            occurrences["seed"].astype(np.int64) << 32 | np.arange(len(occurrences))
        )
        occurrences = occurrences.take(
            _match_flank_keys(occurrences, sorted_keys & 0xFFFFFFFF, sorted_keys >> 32)[
                0
            ]
        )
        roles = np.full(len(occurrences), -1, np.int8)
        for n_left in range(flank_size + 1):
            match_idx, query_idx = _match_flank_keys(
                occurrences,
                *_compute_flank_keys(occurrences, n_left, flank_size - n_left),
            )
            roles[match_idx] = np.maximum(roles[match_idx], SOURCE)
            roles[query_idx] = np.where(
                occurrences["before"][query_idx] == 0, RESUMING, ASKING
            )
        shared_idx = np.flatnonzero(roles >= SOURCE)
        shared_idx = shared_idx[np.argsort(occurrences["doc_id"][shared_idx])]
        yield pa.record_batch(
            {
                "doc_id": occurrences["doc_id"][shared_idx],
                "start": occurrences["start"][shared_idx],
                "role": roles[shared_idx],
            }
        )


def _compute_flank_keys(
    occurrences: np.ndarray, n_left: int, n_right: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return occurrence indices and their flank keys, sorted by key.

    Each key combines the seed with ``n_left`` words before it and ``n_right`` words after it,
    skipping at most one word, so two sequences that are one edit apart share a key.
    """
    flanks = np.column_stack([occurrences["left"], occurrences["right"]]).view(np.uint8)
    right_columns = range(_FLANK_WORDS, _FLANK_WORDS + n_right)
    if n_left:
        patterns = [
            (*range(end - n_left, end), *right_columns)
            for end in (_FLANK_WORDS, _FLANK_WORDS - 1)
        ]
    else:
        patterns = list(combinations([*right_columns, right_columns.stop], n_right))
    keys = np.tile(occurrences["seed"].astype(np.int64), (len(patterns), 1))
    in_bounds = np.ones(keys.shape, bool)
    for columns in zip(*patterns):
        words = flanks.T[list(columns)]
        keys = keys << 8 | words
        in_bounds = in_bounds & (words != 0)
    order = np.argsort(keys := keys[in_bounds])
    return np.nonzero(in_bounds)[1][order], keys[order]


def _match_flank_keys(
    occurrences: np.ndarray, indices: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices of all occurrences with a queried key, and the indices of the queries.

    ``indices`` and ``keys`` must be sorted by key. A query is an occurrence that needs a source
    and shares its key with an earlier document. A key that always follows the same word is
    skipped, as it only extends the matches of the previous seed.
    """
    duplicates = np.pad(keys[1:] == keys[:-1], 1)
    duplicates = np.flatnonzero(duplicates[1:] | duplicates[:-1])
    if not len(indices := indices[duplicates]):
        return indices, indices
    occurrences, group_offsets = occurrences.take(indices), get_group_offsets(
        keys[duplicates]
    )
    group_idx = get_group_indices(group_offsets)
    min_doc_id = np.minimum.reduceat(occurrences["doc_id"], group_offsets[:-1])
    min_prev_word, max_prev_word = (
        f.reduceat(occurrences["before"], group_offsets[:-1])
        for f in (np.minimum, np.maximum)
    )
    starts_match = (min_prev_word < max_prev_word) | (min_prev_word == 0)
    is_query = (
        starts_match[group_idx]
        & occurrences["open"]
        & (occurrences["doc_id"] > min_doc_id[group_idx])
    )
    return (
        indices[np.logical_or.reduceat(is_query, group_offsets[:-1])[group_idx]],
        indices[is_query],
    )


def _extract_contexts(
    batches: Batches, rule: PassageRule, turn: int, n_passes: int
) -> Batches:
    """Yield the context window of each marked occurrence, zero-padded at document boundaries.

    A run of a repeated word is represented by its endpoints and periodic samples, because
    alignment tries every position in the run.
    """
    seed_size = rule.anchor_words
    for batch in slice_batches(batches, "words"):
        words, doc_offsets, seeds = _compute_seeds(batch, seed_size)
        doc_idx = np.repeat(np.arange(len(batch)), batch["marks"].value_lengths())
        positions, roles = np.divmod(
            np.sort(4 * doc_offsets[doc_idx] + batch["marks"].flatten().to_numpy()), 4
        )
        starts = positions - doc_offsets[doc_idx]
        keep_mask = _partition_seeds(seeds[positions], n_passes) == turn
        continues_run = (np.diff(positions) == 1) & (np.diff(doc_idx) == 0)
        continues_run &= (np.diff(seeds[positions]) == 0) & (np.diff(roles) == 0)
        keep_mask[1:-1] &= ~(continues_run[:-1] & continues_run[1:]) | (
            starts[1:-1] % (2 * CONTEXT_WORDS) == 0
        )
        if not keep_mask.any():
            continue
        positions = positions[keep_mask]
        doc_idx = doc_idx[keep_mask]
        contexts = sliding_window_view(
            _pad_documents(words, doc_offsets, CONTEXT_WORDS),
            seed_size + 2 * CONTEXT_WORDS,
        )
        yield pa.record_batch(
            {
                "seed": seeds[positions].view(np.int64),
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": starts[keep_mask].astype(np.int32),
                "role": roles[keep_mask].astype(np.int8),
                "context": _pack_rows(
                    contexts[positions + CONTEXT_WORDS * doc_idx],
                    np.arange(len(positions) + 1),
                ),
            }
        )
