"""What a task does with the contexts of a seed: find for each a source that it repeats.

Words are cut once, however many documents hold them. So of the sources with which a place lies in
a passage, only the most similar one and the one whose exact match goes furthest are passed on. A
place is left without a source only after every earlier context has been ruled out.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cellwave.llm.batches import (
    SLICE_BYTES,
    Batches,
    get_group_offsets,
    get_group_indices,
    slice_batches,
    get_utf8_buffer,
    rebatch_by_key,
)
from cellwave.llm.chaining import CONTEXT_WORDS, may_align
from cellwave.llm.passage_rule import PassageRule

# A place that resumes the search after a known repeat also takes matches that began before it.
SOURCE, ASKING, RESUMING = range(3)

Pairs = tuple[np.ndarray, np.ndarray]

_ROW_BATCH_SIZE = 2**10
_PAIR_BATCH_SIZE = 2**11
_HIT_BATCH_SIZE = 2**19
_TILE_SIZE = 2**8
_FIRST_ROUND_SIZE = 2**5
_NUM_SLOTS = 2**12
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def select_sources(batches: Batches, rule: PassageRule) -> Batches:
    """The anchors of contexts that arrive in the order of ``seed``, ``doc_id`` and ``start``."""
    for batch in rebatch_by_key(
        slice_batches(batches, "context", 4 * SLICE_BYTES), "seed"
    ):
        search = _SourceSearch(batch, rule)
        search.compare(search.look_up())
        low, high = 0, _FIRST_ROUND_SIZE
        while len(rows := np.flatnonzero(search.crowded & (search.n_earlier > low))):
            search.compare(search.scan(rows, low, high))
            low, high = high, 4 * high
        a, b = search.outcome()
        doc_id = batch["doc_id"].to_numpy()
        start = batch["start"].to_numpy()
        yield pa.record_batch(
            {
                "doc_id": doc_id[a],
                "source_id": doc_id[b],
                "shift": start[b] - start[a],
                "start": start[a]
                - _common_prefix_length(search.left[a], search.left[b]),
                "end": start[a]
                + _common_prefix_length(search.right[a], search.right[b]),
            }
        )


class _SourceSearch:
    """The contexts of some seeds, and the best sources found for each so far."""

    def __init__(self, batch: pa.RecordBatch, rule: PassageRule) -> None:
        seed, doc_id, role = (
            batch[name].to_numpy() for name in ("seed", "doc_id", "role")
        )
        self.rule = rule
        self.words = (
            get_utf8_buffer(batch["context"])[0].view("<u4").reshape(len(batch), -1)
        )
        self.left, self.right = (
            self.words[:, CONTEXT_WORDS - 1 :: -1],
            self.words[:, CONTEXT_WORDS:],
        )
        self.is_run = (self.right[:, : rule.anchor_words] == self.right[:, :1]).all(
            axis=1
        )
        self.before = np.where((role == RESUMING) | self.is_run, 0, self.left[:, 0])
        self.asking = np.flatnonzero(role != SOURCE)
        self.sources = np.unique(
            batch["context"].dictionary_encode().indices, return_index=True
        )[1]
        self.seed_start, self.doc_start = (
            borders[get_group_indices(borders)]
            for borders in (get_group_offsets(seed), get_group_offsets(seed, doc_id))
        )
        self.first_source = np.searchsorted(self.sources, self.seed_start)
        self.n_earlier = (
            np.searchsorted(self.sources, self.doc_start) - self.first_source
        )
        self.crowded = np.zeros(len(batch), bool)
        self.closest, self.furthest = np.zeros((2, len(batch)), np.int64)
        self.undecided = []

    def look_up(self) -> Iterator[Pairs]:
        """Asking rows, each with the earlier rows of its seed that may share enough shingles.

        A row's most common shingles, fewer than it needs, count as shared without being looked up.
        A row whose other shingles are common too is marked as ``crowded``, and left to ``scan``.
        """
        size = min(3, self.rule.anchor_words)
        needed = self.rule.shared_shingles(size)
        width = self.words.shape[1] - size + 1
        index = np.empty((len(self.sources), width), np.int64)
        for rows, cells in zip(_iter_chunks(self.sources), _iter_chunks(index)):
            cells[:] = (
                _hash_shingles(self.words[rows], size).astype(np.int64) << 32
                | rows[:, None]
            )
        index = index.ravel()
        index.sort()
        for rows in _iter_chunks(self.asking):
            keys = _hash_shingles(self.words[rows], size).astype(np.int64) << 32
            order = np.argsort((keys | rows[:, None]).ravel())
            low, high = np.empty((2, *keys.shape), np.int64)
            for bound, row in (
                (low, self.seed_start[rows]),
                (high, self.doc_start[rows]),
            ):
                bound.ravel()[order] = np.searchsorted(
                    index, (keys | row[:, None]).ravel()[order]
                )
            hits = (high - low) * (keys != 0)
            hits[(hits > 0).sum(axis=1) < needed] = 0
            skipped = hits > np.sort(hits)[:, [-np.clip(needed - 2, 1, width)]]
            hits[skipped] = 0
            missing = needed - skipped.sum(axis=1)
            n_earlier = self.n_earlier[rows]
            self.crowded[rows] = (n_earlier > _FIRST_ROUND_SIZE) & (
                hits.sum(axis=1) > n_earlier
            )
            hits[self.crowded[rows]] = 0
            for at, end in pairwise(
                get_group_offsets(np.cumsum(hits.sum(axis=1)) // _HIT_BATCH_SIZE)
            ):
                cell, entry = _expand_ranges(low[at:end].ravel(), hits[at:end].ravel())
                pairs = (at + cell // width) << 32 | index[entry] & 0xFFFFFFFF
                pairs, n_shared = np.unique(pairs, return_counts=True)
                pairs = pairs[n_shared >= missing[pairs >> 32]]
                yield from self._with_enough_words(
                    rows[pairs >> 32], pairs & 0xFFFFFFFF
                )

    def scan(self, rows: np.ndarray, low: int, high: int) -> Iterator[Pairs]:
        """``rows`` with those of their seed's sources from ``low`` to ``high`` that may serve."""
        for group in np.split(rows, get_group_offsets(self.seed_start[rows])[1:-1]):
            sources = self.sources[self.first_source[group[0]] :]
            sources = sources[low : min(high, self.n_earlier[group[-1]])]
            has_source = self.furthest[group] > 0
            yield from self._going_further(group[has_source], sources)
            waiting = group[~has_source]
            for own in _iter_chunks(waiting, _TILE_SIZE):
                others = sources[sources < self.doc_start[own[-1]]]
                if (self.before[own] == self.before[own[0]]).all():
                    others = others[self._begins(own[-1], others)]
                for other in _iter_chunks(
                    others, _TILE_SIZE**2 // max(len(own), _FIRST_ROUND_SIZE)
                ):
                    close = self._begins(own[:, None], other)
                    close &= self._holds_enough(other, own)
                    if close.any():
                        a, b = np.nonzero(close & self._holds_enough(own, other).T)
                        yield own[a], other[b]

    def compare(self, candidates: Iterable[Pairs]) -> None:
        """Align pairs of contexts outwards from their seed, and note those that hold a passage."""
        rule = self.rule
        for a, b in _rebatch_pairs(candidates):
            left, right = (
                _fewest_edits(side[a], side[b]) for side in (self.left, self.right)
            )
            surplus = _compute_similarity_margin(left, right, rule).max(axis=0)
            reach = _encode_rank(_common_prefix_length(self.right[a], self.right[b]), b)
            found = surplus >= 0
            np.maximum.at(self.closest, a[found], _encode_rank(surplus, b)[found])
            np.maximum.at(self.furthest, a[found], reach[found])
            # Only the whole texts can tell about what leaves the context, or slides along a run.
            at_border = np.minimum(left[-1], right[-1]).min(axis=0)
            unsure = self.is_run[a] | (
                at_border <= rule.max_edits(2 * rule.min_words - 1)
            )
            unsure &= reach > self.furthest[a]
            self.undecided.append((a[unsure], b[unsure], reach[unsure]))

    def outcome(self) -> Pairs:
        """Each row with its best sources, and with the undecided ones that would go further."""
        rows = np.flatnonzero(self.furthest)
        limits = self.rule.matched_words, self.rule.similarity
        pairs = [
            rows << 32 | ~best[rows] & 0xFFFFFFFF
            for best in (self.closest, self.furthest)
        ]
        for a, b, reach in self.undecided:
            needed = reach > self.furthest[a]
            for at in np.flatnonzero(needed):
                needed[at] = may_align(*self.words[[a[at], b[at]]].tolist(), *limits)
            pairs.append(a[needed] << 32 | b[needed])
        return np.divmod(np.unique(np.concatenate(pairs)), 2**32)

    def _begins(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether ``b`` is earlier, and its match with ``a`` is not that of the seed before."""
        continues = (self.before[a] != 0) & (self.before[a] == self.left[b, 0])
        return (b < self.doc_start[a]) & ~continues

    def _holds_enough(self, holders: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """For each of ``rows`` and each of ``holders``: whether this has enough of its words."""
        return _may_contain_passage(
            _build_word_index(self.words[holders])[_hash_to_slots(self.words[rows]).T],
            self.rule,
        )

    def _with_enough_words(self, a: np.ndarray, b: np.ndarray) -> Iterator[Pairs]:
        for at in _iter_chunks(np.flatnonzero(self._begins(a, b)), _PAIR_BATCH_SIZE):
            for holders, rows in ((a, b), (b, a)):
                holders, own = np.unique(holders[at], return_inverse=True)
                held = _build_word_index(self.words[holders])[
                    _hash_to_slots(self.words[rows[at]]), own[:, None]
                ]
                at = at[_may_contain_passage(np.ascontiguousarray(held.T), self.rule)]
            yield a[at], b[at]

    def _going_further(self, rows: np.ndarray, sources: np.ndarray) -> Iterator[Pairs]:
        """``rows`` with the sources that match at least one word more than their furthest."""
        reached = self.furthest[rows] >> 32
        for n in np.unique(reached[reached < self.right.shape[1]]):
            own = rows[(reached == n) & (self.right[rows, n] != 0)]
            weights = np.cumprod(np.full(n + 1, _HASH_MULTIPLIER, np.uint64))
            wanted, given = (self.right[at, : n + 1] @ weights for at in (own, sources))
            order = np.argsort(given)
            low, high = (
                np.searchsorted(given[order], wanted, side)
                for side in ("left", "right")
            )
            for at, end in pairwise(
                get_group_offsets(np.cumsum(high - low) // _HIT_BATCH_SIZE)
            ):
                a, b = _expand_ranges(low[at:end], high[at:end] - low[at:end])
                yield from self._with_enough_words(own[at + a], sources[order[b]])


def _iter_chunks(rows: np.ndarray, size: int = _ROW_BATCH_SIZE) -> Iterator[np.ndarray]:
    return (rows[at : at + size] for at in range(0, len(rows), size))


def _rebatch_pairs(pairs: Iterable[Pairs]) -> Iterator[np.ndarray]:
    held = np.empty((2, 0), np.int64)
    for more in pairs:
        held = np.hstack([held, more])
        while held.shape[1] >= _PAIR_BATCH_SIZE:
            yield held[:, :_PAIR_BATCH_SIZE]
            held = held[:, _PAIR_BATCH_SIZE:]
    if held.size:
        yield held


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> Pairs:
    """For all members of several ranges: the number of the range, and the member."""
    number = np.repeat(np.arange(len(sizes)), sizes)
    return number, (starts - np.cumsum(sizes) + sizes)[number] + np.arange(len(number))


def _encode_rank(merit: np.ndarray, source: np.ndarray) -> np.ndarray:
    """One number that is higher for more merit, and then for an earlier source."""
    return merit.astype(np.int64) << 32 | ~source & 0xFFFFFFFF


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.logical_and.accumulate((a == b) & (a != 0), axis=1).sum(
        axis=1, dtype=np.int32
    )


def _hash_shingles(contexts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each context's shingles, with repeats numbered apart and 0 beyond the text."""
    windows = sliding_window_view(contexts, size, axis=1)
    hashes = np.zeros(windows.shape[:2], np.uint32)
    for at in range(size):
        hashes = (hashes + windows[:, :, at]) * _HASH_MULTIPLIER
    hashes[(windows[:, :, 0] == 0) | (windows[:, :, -1] == 0)] = 0
    hashes.sort()
    column = np.arange(1, hashes.shape[1], dtype=np.uint32)
    first = np.maximum.accumulate(column * (hashes[:, 1:] != hashes[:, :-1]), axis=1)
    hashes[:, 1:] += (column - first) * (hashes[:, 1:] != 0)
    return hashes


def _hash_to_slots(contexts: np.ndarray) -> np.ndarray:
    """A short hash of each word and the side of the seed that it is on; 0 beyond the text."""
    first = np.where(
        np.arange(contexts.shape[1]) < CONTEXT_WORDS, 1, _NUM_SLOTS + 1
    ).astype(np.uint32)
    return ((contexts & _NUM_SLOTS - 1) + first) * (contexts != 0)


def _build_word_index(contexts: np.ndarray) -> np.ndarray:
    """For each slot, which contexts hold it. The first word of the seed counts on both sides."""
    slots = _hash_to_slots(contexts)
    own = np.arange(len(contexts))
    table = np.zeros((2 * _NUM_SLOTS + 1, len(contexts)), bool)
    table[slots, own[:, None]] = table[slots[:, CONTEXT_WORDS] - _NUM_SLOTS, own] = True
    table[0] = False
    return table


def _may_contain_passage(held: np.ndarray, rule: PassageRule) -> np.ndarray:
    """Whether a passage is possible if each word that is not ``held`` by the other is an edit."""
    sides = []
    for side in (held[CONTEXT_WORDS - 1 :: -1], held[CONTEXT_WORDS:]):
        sides.append(edits := np.zeros((len(side) + 1, *side.shape[1:]), np.int8))
        for n, is_held in enumerate(side):
            np.add(edits[n], (~is_held).view(np.int8), out=edits[n + 1])
    return _compute_similarity_margin(*sides, rule) >= 0


def _compute_similarity_margin(
    left: np.ndarray, right: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """How far the best long enough stretch around the seed exceeds the similarity, if it does.

    The first ``n`` words of a side take ``left[n]`` or ``right[n]`` edits.
    """
    gain, cost = (1 - Fraction(rule.similarity).limit_denominator()).as_integer_ratio()
    kind = np.min_scalar_type(-cost * (len(left) + len(right))).type
    best = np.full(left.shape[1:], -1, kind)
    ahead = np.full_like(best, -cost * len(right))
    on = len(right)
    for back in range(max(0, rule.min_words - on + 1), len(left)):
        while on > max(0, rule.min_words - back):
            on -= 1
            np.maximum(ahead, gain * on - kind(cost) * right[on], out=ahead)
        np.maximum(best, ahead + (gain * back - kind(cost) * left[back]), out=best)
    return best


def _fewest_edits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """By length, side and pair of rows: the edit distance of a prefix to the other's nearest one.

    The alignment matrices of all pairs are filled together, one antidiagonal at a time.
    """
    n_pairs, n = a.shape
    # What lies beyond the texts must not match.
    a = np.ascontiguousarray(a.T)
    b = np.ascontiguousarray(np.maximum(b, 1).T[::-1])
    fewest = np.tile(np.arange(n + 1, dtype=np.int8)[:, None], (2, 1, n_pairs))
    older, old, new = np.zeros((3, n + 1, n_pairs), np.int8)
    old[:2] = 1
    for k in range(2, 2 * n + 1):
        low, high = max(1, k - n), min(n, k - 1) + 1
        changed = (a[low - 1 : high - 1] != b[n - k + low : n - k + high]).view(np.int8)
        changed += older[low - 1 : high - 1]
        cells = np.minimum(old[low - 1 : high - 1], old[low:high], out=new[low:high])
        cells += 1
        np.minimum(cells, changed, out=cells)
        for lowest in (fewest[0, low:high], fewest[1, k - low : k - high : -1]):
            np.minimum(lowest, cells, out=lowest)
        if k <= n:
            new[0] = new[k] = k
        older, old, new = old, new, older
    return fewest.swapaxes(0, 1)
