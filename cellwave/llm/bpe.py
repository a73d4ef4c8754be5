"""Vectorized byte-pair encoding (BPE) and decoding.

Each task splits its texts at spaces, pre-tokenizes each distinct segment into words, and encodes
each distinct word once. The symbols of thousands of words share one flat array. Each round merges
every word's lowest-rank pair, found by binary search over the sorted pair keys. No shuffle occurs.
"""

from array import array
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame

from cellwave.llm.batches import (
    Batches,
    get_group_offsets,
    get_group_indices,
    map_text_batches,
    slice_batches,
    get_utf8_buffer,
)
from cellwave.llm.vocabulary import (
    Vocabulary,
    WordSplitter,
    pair_keys,
    make_word_splitter,
)

# Larger slices deduplicate more words, but a slice needs about 20 times its size in memory.
_SLICE_BYTES = 2**22
_WORD_BATCH_SIZE = 2**14
_NO_MERGE = np.iinfo(np.int32).max


def encode_texts(
    docs_df: DataFrame, vocabulary: Vocabulary, *, decoded: bool = False
) -> DataFrame:
    """Tokenize each row's text into ``doc_id`` and ``token_ids``, without adding special tokens.

    If ``decoded`` is true, a ``decoded`` column holds the round-tripped text. Null and empty texts
    produce no tokens, and long texts are not truncated. Special tokens in a text map to their ids.
    Duplicate rows and rows with a null id are encoded normally. Other columns are ignored, and
    empty input produces an empty result.
    """

    def encode_batches(batches: Batches) -> Batches:
        split_words = make_word_splitter(vocabulary)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            token_ids = _encode_slice(batch["text"], split_words, vocabulary)
            for chunk in slice_batches(
                [batch.append_column("token_ids", token_ids)], "text"
            ):
                if decoded:
                    chunk = chunk.append_column(
                        "decoded", _decode_slice(chunk["token_ids"], vocabulary)
                    )
                yield chunk.drop_columns("text")

    schema = "doc_id bigint, token_ids array<int>" + (
        ", decoded string" if decoded else ""
    )
    texts_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return map_text_batches(texts_df, encode_batches, schema)


def decode_tokens(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and the ``decoded`` text.

    If the vocabulary has no decoder, its raw tokens are joined with spaces. Null and unknown ids
    are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts = _decode_slice(batch["token_ids"], vocabulary)
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": texts})

    token_ids_expr = "CAST(coalesce(token_ids, array()) AS ARRAY<BIGINT>) AS token_ids"
    token_ids_df = encoded_df.selectExpr("bigint(doc_id) AS doc_id", token_ids_expr)
    return token_ids_df.mapInArrow(decode_batches, "doc_id bigint, decoded string")


def _encode_slice(
    texts: pa.Array, split_words: WordSplitter, vocabulary: Vocabulary
) -> pa.ListArray:
    segments, segment_offsets = _split_at_spaces(texts)
    word_to_id = {
        token: word_id for word_id, token in enumerate(vocabulary.special_ids)
    }
    word_ids = array("i")
    word_offsets = array("i", [0])
    for start in range(0, len(segments.dictionary), _WORD_BATCH_SIZE):
        for segment in segments.dictionary[
            start : start + _WORD_BATCH_SIZE
        ].to_pylist():
            for word in split_words(segment.decode(errors="replace")):
                word_ids.append(word_to_id.setdefault(word, len(word_to_id)))
            word_offsets.append(len(word_ids))
    special_tokens = [[token_id] for token_id in vocabulary.special_ids.values()]
    word_tokens = [pa.array(special_tokens, pa.list_(pa.int32()))]
    for word_batch in batched(
        islice(word_to_id, len(special_tokens), None), _WORD_BATCH_SIZE
    ):
        word_tokens.append(_merge_words(pa.array(word_batch, pa.binary()), vocabulary))
    segment_tokens = _concat_lists_by_group(
        pa.concat_arrays(word_tokens), np.asarray(word_ids), np.asarray(word_offsets)
    )
    return _concat_lists_by_group(
        segment_tokens, segments.indices.to_numpy(), segment_offsets
    )


def _merge_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Apply BPE merges and return the token ids of each word. Words must be non-empty."""
    data, offsets = get_utf8_buffer(words)
    symbols = vocabulary.byte_ids[data]
    symbols[offsets[1:] - 1] = vocabulary.last_byte_ids[data[offsets[1:] - 1]]
    word_ids = get_group_indices(offsets).astype(np.int32)
    byte_pos = np.arange(len(data), dtype=np.int32)
    token_ids = np.full(len(data), -1, np.int32)
    ranks = _get_merge_ranks(symbols, word_ids, byte_pos, vocabulary)
    while len(symbols):
        word_starts = get_group_offsets(word_ids)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, word_starts[:-1]), np.diff(word_starts)
        )
        is_active = min_ranks != _NO_MERGE
        token_ids[byte_pos[~is_active]] = symbols[~is_active]
        to_merge = _drop_overlapping_pairs(
            np.flatnonzero(is_active & (ranks == min_ranks))
        )
        symbols[to_merge] = vocabulary.merged_ids[ranks[to_merge]]
        ranks[to_merge], is_active[to_merge + 1] = -1, False
        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        word_ids = word_ids[active]
        byte_pos = byte_pos[active]
        ranks = ranks[active]
        merged = np.flatnonzero(ranks < 0)
        changed = np.append(merged, np.maximum(merged - 1, 0))
        ranks[changed] = _get_merge_ranks(symbols, word_ids, changed, vocabulary)
    token_starts = np.flatnonzero(token_ids >= 0)
    return pa.ListArray.from_arrays(
        np.searchsorted(token_starts, offsets), token_ids[token_starts]
    )


def _get_merge_ranks(
    symbols: np.ndarray, word_ids: np.ndarray, pos: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Look up the merge rank of each symbol at ``pos`` paired with the next one in its word."""
    next_pos = np.minimum(pos + 1, len(symbols) - 1)
    keys = pair_keys(symbols[pos], symbols[next_pos])
    key_idx = np.searchsorted(vocabulary.pair_keys[:-1], keys)
    can_merge = (
        (vocabulary.pair_keys[key_idx] == keys)
        & (word_ids[pos] == word_ids[next_pos])
        & (pos < next_pos)
    )
    return np.where(can_merge, vocabulary.ranks[key_idx], _NO_MERGE)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs, such as in ``aaaa``."""
    indices = np.arange(len(positions))
    run_offsets = get_group_offsets(positions - indices)
    return positions[
        (indices - np.repeat(run_offsets[:-1], np.diff(run_offsets))) % 2 == 0
    ]


def _split_at_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space that is known to follow a non-whitespace character.

    Returns the dictionary-encoded segments and the index of each text's first segment. Two-byte
    characters from U+00C0 up are never whitespace, so text in European scripts is split too.
    """
    data, text_offsets = get_utf8_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    after_visible_ascii = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F)
    after_two_byte_char = (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    is_boundary[2:-1] = (data[2:] == 0x20) & (after_visible_ascii | after_two_byte_char)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return segments.dictionary_encode(), np.searchsorted(offsets, text_offsets)


def _concat_lists_by_group(
    lists: pa.ListArray, indices: np.ndarray, group_offsets: np.ndarray
) -> pa.ListArray:
    """Select the lists at ``indices`` and concatenate them within each group."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(
        selected.offsets.take(group_offsets), selected.values
    )


def _decode_slice(token_ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
    is_unknown = (flat_ids < 0) | (flat_ids >= len(vocabulary.spellings))
    tokens = vocabulary.spellings.take(pa.array(flat_ids, mask=is_unknown))
    offsets = token_ids.offsets.to_numpy() - token_ids.offsets[0].as_py()
    n_skipped = np.searchsorted(
        pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
    )
    token_lists = pa.ListArray.from_arrays(offsets - n_skipped, tokens.drop_null())
    texts = pc.binary_join(token_lists, vocabulary.separator).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())
