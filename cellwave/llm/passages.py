"""Detect passages that are exact or near duplicates of passages in earlier documents.

1. Select seeds: the word shingles with the lowest hash in a sliding window (minimizers). Each is
   hashed at two lengths: a short one that tolerates edits, and the minimum match length.
2. Join every shared seed to its first occurrence in the corpus. A passage shared by a billion
   documents therefore produces a billion matches rather than one per pair of documents.
3. Chain the matches of each document pair, then fetch and align only the words around the chains
   (see ``chaining``).

This finds exact copies cheaply, but misses edited ones whose seeds changed or first occur
elsewhere. A second pass looks up every shingle of the remaining words in all earlier documents
(see ``anchors``), then chains and aligns its matches with the best sources.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, expr
from pyspark.sql.pandas.types import from_arrow_schema

from cellwave.functions import named
from cellwave.llm.anchors import find_anchors
from cellwave.llm.batches import (
    Batches,
    find_word_spans,
    get_group_offsets,
    get_group_indices,
    map_text_batches,
    slice_batches,
    hash_spans,
    get_utf8_buffer,
    rebatch_by_key,
)
from cellwave.llm.chaining import (
    CONTEXT_WORDS,
    Match,
    WordReader,
    align_anchors,
    align_chain,
    chain_matches,
    add_flanking_passages,
)
from cellwave.llm.passage_rule import PassageRule
from cellwave.llm.rows import deduplicate_by_id, pack_rows, unpack_rows
from cellwave.llm.sieve import join_sparse_lookup, sieve
from cellwave.operators.joins import join_lookup
from cellwave.workspace import materialize, release, eager_shuffle_cleanup

_BLOCK_WORDS = 256
_PAIR_KEY = ["doc_id", "source_id"]
_PAIR_KEY_FIELDS = [(name, pa.int64()) for name in _PAIR_KEY]
_CHAIN_SCHEMA = pa.schema(
    [
        *_PAIR_KEY_FIELDS,
        ("chains", pa.list_(pa.list_(pa.list_(pa.int32())))),
        (
            "blocks",
            pa.list_(pa.struct([("holder", pa.int64()), ("block", pa.int32())])),
        ),
    ]
)
_PASSAGE_SCHEMA = pa.schema(
    [*_PAIR_KEY_FIELDS, *((name, pa.int32()) for name in Match._fields)]
)


@dataclass(frozen=True)
class PassageSearchConfig(PassageRule):
    """Settings for duplicate passage detection.

    A passage is a duplicate if it has at least ``min_words`` words and a ``similarity`` fraction of
    them align with a source. Seeds for exact copies have ``seed_words`` words. Words are compared
    exactly.
    """

    seed_words: int = 5

    def __post_init__(self):
        if not 0 < self.seed_words <= self.matched_words <= self.min_words:
            raise ValueError(
                "a seed must fit into the matching part of the shortest passage"
            )

    @property
    def window(self) -> int:
        """Minimizer window in shingles, sized so that the shortest passage contains a long seed."""
        return self.min_words - self.matched_words + 1


def find_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per passage that ``doc_id`` duplicates from ``source_id``, a smaller id.

    ``start``, ``end``, ``source_start`` and ``source_end`` are zero-based, end-exclusive word
    offsets; ``n_edits`` counts substituted, inserted and deleted words. Passages from different
    sources may overlap, but a passage shared by many documents is not listed once per source.
    Repetition within a document is handled by the quality rules. Null and empty texts have no
    passages, and long texts are not truncated. Rows are deduplicated by id, and rows with a null id
    are not compared. Other columns are ignored, and empty input returns an empty result.
    """
    return _find_passages(deduplicate_by_id(docs, "doc_id"), search)


def report_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_removed_words``, duplicate ``passages`` and cleaned ``text``.

    The first occurrence of a passage is kept, and texts without duplicates are returned unchanged.
    Nulls and duplicate ids are handled as in ``find_passages``.
    """
    return _with_cleaned_text(docs, search).selectExpr(
        "doc_id",
        "coalesce(cut.n_words, 0) AS n_removed_words",
        "coalesce(passages, array()) AS passages",
        "coalesce(cut.rest, row.text) AS text",
    )


def remove_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return ``docs`` cleaned as in ``report_passages``, dropping documents that become empty."""
    remaining = _with_cleaned_text(docs, search).where("cut.rest IS DISTINCT FROM ''")
    row = col("row").withField("text", coalesce("cut.rest", "row.text"))
    return unpack_rows(remaining.select(row.alias("row")))


def _find_passages(docs: DataFrame, search: PassageSearchConfig) -> DataFrame:
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text").dropna()
    with eager_shuffle_cleanup(docs.sparkSession):
        seeds = _find_shared_seeds(texts, search)
        pairs = _build_pair_chains(seeds, search)
        release(seeds)
        seed_passages = _align_pairs(pairs, texts, search, align_chain)
        anchors = find_anchors(_hash_texts(texts, seed_passages), search)
        pairs = _chain_by_pair(anchors, _group_anchors_by_pair)
        release(anchors)
        anchor_passages = _align_pairs(pairs, texts, search, align_anchors)
        passages = materialize(
            _drop_nested_passages(seed_passages.union(anchor_passages)), "passages"
        )
        release(seed_passages, anchor_passages)
    return passages


def _align_pairs(
    pairs: DataFrame, texts: DataFrame, search: PassageSearchConfig, align: Callable
) -> DataFrame:
    by_document = (
        _join_word_blocks(pairs, texts)
        .repartition("doc_id")
        .sortWithinPartitions(*_PAIR_KEY)
    )
    aligned = by_document.mapInArrow(
        partial(_align_batches, search=search, align=align),
        from_arrow_schema(_PASSAGE_SCHEMA),
    )
    passages = materialize(aligned, "passages")
    release(pairs)
    return passages


def _hash_texts(texts: DataFrame, passages: DataFrame) -> DataFrame:
    spans = passages.groupBy("doc_id").agg(
        *named(known="collect_set(struct(start, end))")
    )
    schema = "doc_id bigint, known array<struct<start: int, end: int>>, words binary"
    return map_text_batches(
        join_sparse_lookup(texts, materialize(spans, "known-spans")),
        _pack_words,
        schema,
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages that are contained in another passage from the same source."""
    max_previous_end = """max(end) OVER (
        PARTITION BY doc_id, source_id ORDER BY start, end DESC, n_edits, source_start, source_end
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    with_max_end = passages.select("*", *named(reached=max_previous_end))
    return with_max_end.where("reached IS NULL OR reached < end").drop("reached")


def _find_shared_seeds(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the positions of seeds that occur more than once, typically a small fraction."""
    schema = "doc_id bigint, start int, short_seed bigint, long_seed bigint"
    seeds = materialize(
        map_text_batches(texts, partial(_select_seeds, search=search), schema), "seeds"
    )
    duplicate_keys = (
        seeds.groupBy("short_seed").count().where("count > 1").select("short_seed")
    )
    repeated = materialize(duplicate_keys, "repeated-seeds")
    shared = materialize(
        join_lookup(seeds, repeated, ["short_seed"], "inner"), "shared-seeds"
    )
    release(seeds, repeated)
    return shared


def _build_pair_chains(seeds: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return each document pair's match ``chains`` and the word ``blocks`` around them."""
    stack_expr = (
        f"stack(2, short_seed, {search.seed_words}, long_seed, {search.matched_words})"
    )
    occurrences = seeds.selectExpr(
        "doc_id", "start", f"{stack_expr} AS (seed, length)"
    ).dropna()
    seed_bounds = occurrences.groupBy("seed").agg(
        *named(first="min(struct(doc_id, start))", last_id="max(doc_id)")
    )
    sources = seed_bounds.where("first.doc_id < last_id").selectExpr(
        "seed", "first.doc_id AS source_id", "first.start AS source_start"
    )
    sources = materialize(sources, "first-places")
    matches = (
        join_lookup(occurrences, sources, ["seed"], "inner")
        .where("source_id < doc_id")
        .selectExpr(
            *_PAIR_KEY,
            "source_start - start AS shift",
            "start",
            "start + length AS end",
        )
    )
    pairs = _chain_by_pair(matches, partial(_chain_batches, search=search))
    release(sources)
    return pairs


def _chain_by_pair(
    matches: DataFrame, chain_fn: Callable[[Batches], Batches]
) -> DataFrame:
    ordered = matches.repartition("doc_id").sortWithinPartitions(
        *_PAIR_KEY, "shift", "start"
    )
    return materialize(
        ordered.mapInArrow(chain_fn, from_arrow_schema(_CHAIN_SCHEMA)), "chains"
    )


def _join_word_blocks(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join only the required word blocks, to avoid copying a long document for every pair."""
    doc_ids = pairs.selectExpr("explode(array(doc_id, source_id)) AS doc_id").distinct()
    candidates, _ = sieve(texts, doc_ids)
    blocks = map_text_batches(
        candidates, _split_into_blocks, "holder bigint, block int, words binary"
    )
    block_keys = pairs.selectExpr(*_PAIR_KEY, "inline(blocks)")
    fetched = join_lookup(block_keys, blocks, ["holder", "block"], "inner").repartition(
        *_PAIR_KEY
    )
    words = fetched.groupBy(*_PAIR_KEY).agg(
        *named(blocks="collect_list(struct(holder, block, words))")
    )
    return pairs.drop("blocks").join(words, _PAIR_KEY)


def _with_cleaned_text(docs: DataFrame, search: PassageSearchConfig) -> DataFrame:
    docs = deduplicate_by_id(docs, "doc_id")
    passage_expr = "struct(start, end, source_id, source_start, source_end, n_edits)"
    agg_cols = named(passages=f"sort_array(collect_list({passage_expr}))")
    duplicates = materialize(
        _find_passages(docs, search).groupBy("doc_id").agg(*agg_cols), "repeats"
    )
    joined = join_sparse_lookup(pack_rows(docs, doc_id="bigint(doc_id)"), duplicates)

    @arrow_udf("rest string, n_words bigint")
    def clean_texts(texts: pa.Array, passages: pa.Array) -> pa.Array:
        results = [
            (
                _strip_passages(text.as_py(), doc_passages.as_py())
                if text.is_valid
                else (None, None)
            )
            for text, doc_passages in zip(texts, passages)
        ]
        return pa.array(
            results, pa.struct([("rest", pa.string()), ("n_words", pa.int64())])
        )

    affected_text = expr("if(passages IS NOT NULL, binary(row.text), NULL)")
    # Wrap the UDF in a generator so it runs once per text, even if a filter also uses the result.
    return joined.select(
        "*", explode(array(clean_texts(affected_text, "passages"))).alias("cut")
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content, offsets = get_utf8_buffer(texts)
    words = find_word_spans(content, offsets)
    return hash_spans(content, words.starts, words.ends), words.first


def _pack_words(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        hashes, offsets = _hash_words(batch["text"])
        words = [
            hashes[start:end].astype("<u4").tobytes()
            for start, end in pairwise(offsets)
        ]
        yield batch.select(["doc_id", "known"]).append_column(
            "words", pa.array(words, pa.binary())
        )


def _select_seeds(batches: Batches, search: PassageSearchConfig) -> Batches:
    short_len = search.seed_words
    long_len = search.matched_words
    for batch in slice_batches(batches, "text"):
        words, offsets = _hash_words(batch["text"])
        positions = np.arange(len(words))
        row_ids = get_group_indices(offsets)
        text_end = offsets[row_ids + 1]
        windows = np.flatnonzero(positions + search.window - 1 + short_len <= text_end)
        if not len(windows):
            continue
        shingles = hash_spans(
            words, positions, np.minimum(positions + short_len, text_end)
        )
        minimizers = (
            windows
            + sliding_window_view(shingles, search.window).argmin(axis=1)[windows]
        )
        starts = minimizers[get_group_offsets(minimizers)[:-1]]
        long_seeds = hash_spans(
            words, starts, np.minimum(starts + long_len, text_end[starts])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_ids[starts]),
                "start": (starts - offsets[row_ids[starts]]).astype(np.int32),
                "short_seed": shingles[starts].view(np.int64),
                "long_seed": pa.array(
                    long_seeds.view(np.int64), mask=starts + long_len > text_end[starts]
                ),
            }
        )


def _chain_batches(batches: Batches, search: PassageSearchConfig) -> Batches:
    # Even an exact passage can have its outermost seeds almost a window away from its ends.
    min_span = search.matched_words - 2 * (search.window - 1)
    for batch in rebatch_by_key(batches, "doc_id"):
        rows = []
        for doc_id, source_id, matches in _merge_adjacent_matches(batch, min_span):
            candidates = chain_matches(matches, overlap=search.seed_words - 1)
            if chains := [
                chain
                for chain in candidates
                if chain[-1].end - chain[0].start >= min_span
            ]:
                rows.append(
                    _build_pair_row(doc_id, source_id, chains, 3 * CONTEXT_WORDS)
                )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_CHAIN_SCHEMA)))


def _group_anchors_by_pair(batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "doc_id"):
        rows = [
            _build_pair_row(doc_id, source_id, [matches], 4 * CONTEXT_WORDS)
            for doc_id, source_id, matches in _merge_adjacent_matches(batch, min_span=0)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_CHAIN_SCHEMA)))


def _build_pair_row(
    doc_id: int, source_id: int, chains: list[list[Match]], margin: int
) -> tuple:
    blocks = set()
    for match in (match for chain in chains for match in chain):
        blocks.update(_get_context_blocks(doc_id, match.start, match.end, margin))
        blocks.update(
            _get_context_blocks(source_id, match.source_start, match.source_end, margin)
        )
    return doc_id, source_id, chains, sorted(blocks)


def _merge_adjacent_matches(
    batch: pa.RecordBatch, min_span: int
) -> Iterator[tuple[int, int, list[Match]]]:
    """Merge adjacent or overlapping matches and yield the pairs spanning at least ``min_span``."""
    doc_id, source_id, shift, start, end = (
        column.to_numpy() for column in batch.columns
    )
    diagonal = get_group_indices(get_group_offsets(doc_id, source_id, shift)) << 32
    max_end = np.maximum.accumulate(diagonal + end)
    run_starts = np.flatnonzero(np.append(True, (diagonal + start)[1:] > max_end[:-1]))
    end = np.maximum.reduceat(end, run_starts)
    doc_id = doc_id[run_starts]
    source_id = source_id[run_starts]
    shift = shift[run_starts]
    start = start[run_starts]
    matches = np.column_stack([start, end, start + shift, end + shift])
    offsets = get_group_offsets(doc_id, source_id)
    spans = np.maximum.reduceat(end, offsets[:-1]) - np.minimum.reduceat(
        start, offsets[:-1]
    )
    for pair in np.flatnonzero(spans >= min_span):
        low, high = offsets[pair : pair + 2]
        yield doc_id[low], source_id[low], [
            Match(*row) for row in matches[low:high].tolist()
        ]


def _get_context_blocks(
    doc_id: int, start: int, end: int, margin: int
) -> list[tuple[int, int]]:
    first = max(0, start - margin) // _BLOCK_WORDS
    last = (end + margin) // _BLOCK_WORDS
    return [(doc_id, block) for block in range(first, last + 1)]


def _split_into_blocks(batches: Batches) -> Batches:
    row_type = pa.struct(
        [("holder", pa.int64()), ("block", pa.int32()), ("words", pa.binary())]
    )
    for batch in slice_batches(batches, "text"):
        hashes, offsets = _hash_words(batch["text"])
        words = hashes.astype("<u4")
        rows = [
            (
                doc_id,
                block,
                words[block_start : min(block_start + _BLOCK_WORDS, end)].tobytes(),
            )
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
            )
            for block, block_start in enumerate(range(start, end, _BLOCK_WORDS))
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _align_batches(
    batches: Batches, search: PassageSearchConfig, align: Callable
) -> Batches:
    thresholds = search.matched_words, search.similarity
    for batch in rebatch_by_key(batches, "doc_id"):
        rows = []
        for low, high in pairwise(get_group_offsets(batch["doc_id"].to_numpy())):
            aligned, covered = [], set()
            for pair in batch.slice(low, high - low).to_pylist():
                doc_id, source_id, chains, blocks = pair.values()
                readers = _make_word_reader(blocks, doc_id, 1), _make_word_reader(
                    blocks, source_id, 2
                )
                passages = []
                for chain in chains:
                    passages += align(
                        [Match(*match) for match in chain], *readers, *thresholds
                    )
                covered.update(
                    *(range(passage.start, passage.end) for passage in passages)
                )
                aligned.append(((doc_id, source_id), passages, readers))
            for ids, passages, readers in aligned:
                rows += [
                    (*ids, *passage)
                    for passage in add_flanking_passages(
                        passages, *readers, covered, search
                    )
                ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_PASSAGE_SCHEMA))
        )


def _make_word_reader(blocks: list[dict], doc_id: int, fill_byte: int) -> WordReader:
    """Build a reader that pads unfetched blocks with ``fill_byte`` to preserve word offsets."""
    doc_blocks = {
        block["block"]: block["words"] for block in blocks if block["holder"] == doc_id
    }
    padding = bytes([fill_byte]) * (4 * _BLOCK_WORDS)
    last_block = max(doc_blocks)

    def read(start: int, end: int) -> list[int]:
        first_block, offset = divmod(max(0, start), _BLOCK_WORDS)
        block_ids = range(first_block, min(end // _BLOCK_WORDS, last_block) + 1)
        words = b"".join(doc_blocks.get(block, padding) for block in block_ids)
        return np.frombuffer(words, "<u4")[
            offset : end - first_block * _BLOCK_WORDS
        ].tolist()

    return read


def _strip_passages(text: bytes, passages: list[dict]) -> tuple[str, int]:
    """Remove passages and their trailing whitespace; return the text and the removed word count."""
    starts = find_word_spans(
        np.frombuffer(text, np.uint8), np.array([0, len(text)])
    ).starts
    starts = np.append(starts, len(text))
    segments = [text[: starts[0]]]
    cursor = 0
    n_removed = 0
    for passage in passages:
        start = max(cursor, passage["start"])
        end = max(cursor, passage["end"])
        segments.append(text[starts[cursor] : starts[start]])
        cursor, n_removed = end, n_removed + end - start
    tail = text[starts[cursor] :]
    cleaned = b"".join(segments) + tail if tail else b"".join(segments).rstrip()
    return cleaned.decode(errors="replace"), n_removed
