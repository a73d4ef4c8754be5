"""Tests for source selection among contexts that share a seed, using synthetic word hashes."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cellwave.llm import contexts
from cellwave.llm.chaining import CONTEXT_WORDS
from cellwave.llm.passage_rule import PassageRule

WIDTH = 2 * CONTEXT_WORDS + 4


def make_contexts_with_shared_line(n_rows, line_words):
    """Generate random contexts from a small vocabulary, with a shared line starting at the seed."""
    rows = np.random.default_rng(1).integers(2, 30, (n_rows, WIDTH)).astype("<u4")
    rows[:, CONTEXT_WORDS : CONTEXT_WORDS + line_words] = 100 + np.arange(line_words)
    return rows


def get_selected_pairs(rows):
    batch = pa.record_batch(
        {
            "seed": [0] * len(rows),
            "doc_id": range(len(rows)),
            "start": [CONTEXT_WORDS] * len(rows),
            "role": [contexts.RESUMING] * len(rows),
            "context": [row.tobytes() for row in rows],
        }
    )
    selected = pa.Table.from_batches(
        contexts.select_sources([batch], PassageRule())
    ).to_pylist()
    return [(row["doc_id"], row["source_id"]) for row in selected]


def reference_edit_matrices(query, candidates):
    col_indexes = np.arange(len(query) + 1)
    rows = [np.tile(col_indexes, (len(candidates), 1))]
    for word in query:
        row = rows[-1] + 1
        row[:, 1:] = np.minimum(row[:, 1:], rows[-1][:, :-1] + (candidates != word))
        rows.append(np.minimum.accumulate(row - col_indexes, axis=1) + col_indexes)
    return np.stack(rows, axis=1)


def contains_matching_passage(query, candidates):
    left = reference_edit_matrices(
        query[CONTEXT_WORDS - 1 :: -1], candidates[:, CONTEXT_WORDS - 1 :: -1]
    )
    right = reference_edit_matrices(
        query[CONTEXT_WORDS:], candidates[:, CONTEXT_WORDS:]
    )
    length = np.add.outer(np.arange(left.shape[1]), np.arange(right.shape[1]))
    edits = np.minimum(
        *(left.min(axis)[:, :, None] + right.min(axis)[:, None] for axis in (1, 2))
    )
    return (5 * (length - edits) >= 4 * np.maximum(length, 50)).any(axis=(1, 2))


@pytest.mark.parametrize("line_words", [33, 35, 37])
def test_selects_source_iff_context_has_matching_passage(line_words):
    rows = make_contexts_with_shared_line(160, line_words)
    valid_pairs = {
        (a, b)
        for a in range(len(rows))
        for b in np.flatnonzero(contains_matching_passage(rows[a], rows[:a]))
    }
    selected_pairs = get_selected_pairs(rows)
    assert valid_pairs >= set(selected_pairs)
    assert {a for a, _ in selected_pairs} == {a for a, _ in valid_pairs} != set()


def test_alignment_count_scales_linearly_with_duplicate_passages(monkeypatch):
    align, sizes = contexts._fewest_edits, []
    monkeypatch.setattr(
        contexts, "_fewest_edits", lambda a, b: sizes.append(len(a)) or align(a, b)
    )
    get_selected_pairs(make_contexts_with_shared_line(500, 39))
    baseline_count = sum(sizes)
    assert len(get_selected_pairs(make_contexts_with_shared_line(2000, 39))) <= 2 * 2000
    assert sum(sizes) - baseline_count < 6 * baseline_count


def test_any_edit_distribution_leaves_three_word_flanking_match():
    assert PassageRule().has_wing(3) and not PassageRule().has_wing(4)
    rng = random.Random(2)
    for n_words in range(50, 150):
        for _ in range(50):
            edit_positions = sorted(rng.sample(range(n_words), n_words // 5))
            run_lengths = np.diff([-1, *edit_positions, n_words]) - 1
            assert (run_lengths[1:] + run_lengths[:-1]).max() >= 7
