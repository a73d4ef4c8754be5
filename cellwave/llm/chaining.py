"""What a task does with the seed matches of one pair of documents: chain them and align the chains.

Chaining follows Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome comparison",
2005, and alignment the diagonal method of Ukkonen, "Algorithms for approximate string matching",
1985. All positions count words, and ends are exclusive.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, islice, pairwise, takewhile
from typing import NamedTuple

import numpy as np

from cellwave.llm.passage_rule import PassageRule

# How far from a seed match words are aligned. Seeds are far closer than this in any real copy.
CONTEXT_WORDS = 64
_GAP_COST = 0.05
_MAX_GAP_EDITS = 12
_MAX_STALLED_EDITS = 4

WordReader = Callable[[int, int], list[int]]


class Match(NamedTuple):
    """A stretch of a document that is ``n_edits`` word edits from a stretch of its source."""

    start: int
    end: int
    source_start: int
    source_end: int
    n_edits: int = 0

    @property
    def length(self) -> int:
        return max(self.end - self.start, self.source_end - self.source_start)


def chain_matches(matches: Sequence[Match], overlap: int) -> list[list[Match]]:
    """Split exact matches into chains that run forwards in both documents, the best chain first.

    A chain scores its matched words, less a cost for each word that it skips in either document.
    That cost is a term for each of two neighbours, so the best predecessor is a prefix maximum in
    a Fenwick tree over the source. Neighbours may share ``overlap`` words, fewer than either has.
    """
    matches = _drop_covered_matches(matches)
    source_ends = sorted(match.source_end for match in matches)
    tree = [(-math.inf, None)] * (len(matches) + 1)
    waiting = sorted(range(len(matches)), key=lambda i: -matches[i].end)
    scores, previous = [], []
    for match in matches:
        while waiting and matches[waiting[-1]].end <= match.start + overlap:
            passed = matches[number := waiting.pop()]
            entry = (
                scores[number] + _GAP_COST * (passed.end + passed.source_end),
                number,
            )
            node = bisect_left(source_ends, passed.source_end) + 1
            while node < len(tree):
                tree[node] = max(tree[node], entry)
                node += node & -node
        best = tree[0]
        node = bisect_right(source_ends, match.source_start + overlap)
        while node:
            best = max(best, tree[node])
            node -= node & -node
        gain = best[0] - _GAP_COST * (match.start + match.source_start)
        scores.append(match.length + max(0, gain))
        previous.append(best[1] if gain > 0 else None)

    chains, free = [], set(range(len(matches)))
    for number in sorted(free, key=lambda i: -scores[i]):
        chain = []
        while number in free:
            free.remove(number)
            chain.append(matches[number])
            number = previous[number]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    chain: Sequence[Match],
    text: WordReader,
    source: WordReader,
    matched: int,
    similarity: float,
) -> Iterator[Match]:
    """The passages along a chain that have the ``similarity`` and at least ``matched`` words right.

    Matches that came from a clash of seed hashes are dropped, and the gaps are aligned. A part of
    the chain that needs too many edits is split at its worst gaps; any other is extended at both
    ends.
    """
    chain = [
        m for m in chain if text(m.start, m.end) == source(m.source_start, m.source_end)
    ]
    gaps = [
        _count_gap_edits(left, right, text, source) for left, right in pairwise(chain)
    ]
    parts = [(0, len(chain) - 1)] if chain else []
    while parts:
        low, high = parts.pop()
        first = chain[low]
        last = chain[high]
        inner = gaps[low:high]
        core = Match(
            first.start, last.end, first.source_start, last.source_end, sum(inner)
        )
        if (core.length - core.n_edits) / core.length < similarity:
            worst = max(inner)
            cuts = [gap for gap in range(low, high) if gaps[gap] == worst]
            parts += [
                (before + 1, cut) for before, cut in pairwise([low - 1, *cuts, high])
            ]
        elif (
            whole := _extend_match(core, text, source, similarity)
        ).length - whole.n_edits >= matched:
            yield whole


def align_anchors(
    anchors: Sequence[Match],
    text: WordReader,
    source: WordReader,
    matched: int,
    similarity: float,
) -> list[Match]:
    """The passages along the chains of ``anchors``, and through each anchor that these leave out.

    Chains give up where edits crowd. Around such an anchor, every number of edits is tried.
    """
    found = []
    for chain in chain_matches(
        anchors, overlap=min(anchor.length for anchor in anchors) - 1
    ):
        found += align_chain(chain, text, source, matched, similarity)
    for anchor in sorted(anchors) + _expand_run_overlaps(anchors, text, source):
        if any(
            passage.start <= anchor.start and anchor.end <= passage.end
            for passage in found
        ):
            continue
        if text(anchor.start, anchor.end) == source(
            anchor.source_start, anchor.source_end
        ):
            found += _align_through_anchor(anchor, text, source, matched, similarity)
    return found


def add_flanking_passages(
    passages: list[Match],
    text: WordReader,
    source: WordReader,
    cut: set[int],
    rule: PassageRule,
) -> list[Match]:
    """``passages``, and the further ones through short exact matches beside them.

    A match whose words are all ``cut`` is passed over, and what is found is added to these.
    """
    size = rule.anchor_words
    limits = (rule.matched_words, rule.similarity)

    def context(read: WordReader, at: int) -> list[int]:
        words = [0] * (CONTEXT_WORDS - at) + read(
            at - CONTEXT_WORDS, at + size + CONTEXT_WORDS
        )
        return words + [0] * (size + 2 * CONTEXT_WORDS - len(words))

    def is_needed(anchor: Match) -> bool:
        return not cut.issuperset(range(anchor.start, anchor.end)) and may_align(
            context(text, anchor.start), context(source, anchor.source_start), *limits
        )

    found = []
    while passages := sorted(set(passages).difference(found)):
        found += passages
        cut.update(*(range(passage.start, passage.end) for passage in passages))
        beside = {
            match
            for one in passages
            for match in _find_flanking_matches(one, text, source, size)
        }
        if anchors := sorted(filter(is_needed, beside)):
            passages = align_anchors(anchors, text, source, *limits)
    return found


def may_align(a: list[int], b: list[int], matched: int, similarity: float) -> bool:
    """Whether two stretches could hold a passage through the word at ``REACH`` in both.

    Each is trimmed where too many of its words are missing from the other. What is left needs a
    common subsequence of ``matched`` words, which is counted with one bit for each word.
    """

    def trimmed(words: list[int], other: set[int]) -> list[int]:
        gains = [(word in other) - similarity + 1e-9 for word in words]
        left = list(accumulate(gains[CONTEXT_WORDS - 1 :: -1], initial=0))
        right = list(accumulate(gains[CONTEXT_WORDS:], initial=0))
        back, on = (
            max(n for n, gain in enumerate(side) if gain + spare >= 0)
            for side, spare in ((left, max(right)), (right, max(left)))
        )
        return words[CONTEXT_WORDS - back : CONTEXT_WORDS + on]

    a, b = trimmed(a, set(b) - {0}), trimmed(b, set(a) - {0})
    places = {}
    for at, word in enumerate(filter(None, a)):
        places[word] = places.get(word, 0) | 1 << at
    unmatched = full = (1 << len(a)) - 1
    for word in b:
        taken = unmatched & places.get(word, 0)
        unmatched = ((unmatched + taken) | (unmatched - taken)) & full
    return len(a) - unmatched.bit_count() >= matched


def edit_distance(a: Sequence[int], b: Sequence[int], limit: int) -> float:
    """The Levenshtein distance of two sequences, or infinity if it is over ``limit``."""
    for edits, front in enumerate(islice(_iter_wavefronts(a, b), limit + 1)):
        if front.get(len(a) - len(b)) == len(a):
            return edits
    return math.inf


def _drop_covered_matches(matches: Sequence[Match]) -> list[Match]:
    """In order, without matches that longer or equal ones cover, as happens in periodic text."""
    kept = []
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, match.source_start)
    ):
        if kept and match.end <= kept[-1].end:
            continue
        bridged = len(kept) > 1 and match.start <= kept[-2].end
        if bridged and kept[-1].length <= min(kept[-2].length, match.length):
            kept.pop()
        kept.append(match)
    return kept


def _find_flanking_matches(
    passage: Match, text: WordReader, source: WordReader, size: int
) -> Iterator[Match]:
    """The exact matches of ``size`` or more words within reach before and after a passage.

    Runs of one word are left out, since ``anchors`` looks each of them up in the whole corpus.
    """
    start, end, source_start, source_end, _ = passage
    before = (start - CONTEXT_WORDS, source_start - CONTEXT_WORDS)
    after = (end - size + 1, source_end - size + 1)
    for low, source_low in (before, after):
        if len(a := text(low, low + CONTEXT_WORDS + size - 1)) < size:
            continue
        b = source(source_low, source_low + CONTEXT_WORDS + size - 1)
        own, other = (list(zip(*(words[n:] for n in range(size)))) for words in (a, b))
        shared = [
            one
            for one in set(own).intersection(other)
            if size == 1 or len(set(one)) > 1
        ]
        if not (places := {shingle: [] for shingle in shared}):
            continue
        for j, shingle in enumerate(other):
            places.get(shingle, []).append(j)
        for i, shingle in enumerate(own):
            for j in places.get(shingle, ()):
                if not (i and j and a[i - 1] == b[j - 1]):
                    n = next(_iter_wavefronts(a[i:], b[j:]))[0]
                    at = max(0, low) + i
                    source_at = max(0, source_low) + j
                    yield Match(at, at + n, source_at, source_at + n)


def _count_gap_edits(
    left: Match, right: Match, text: WordReader, source: WordReader
) -> float:
    sizes = (right.start - left.end, right.source_start - left.source_end)
    if max(sizes) > 2 * CONTEXT_WORDS:
        return math.inf
    shared = max(0, -min(sizes))
    own = text(left.end - shared, right.start)
    return edit_distance(
        own, source(left.source_end - shared, right.source_start), _MAX_GAP_EDITS
    )


def _extend_match(
    core: Match, text: WordReader, source: WordReader, similarity: float
) -> Match:
    start, end, source_start, source_end, n_edits = core
    back, source_back, edits_before = _find_best_prefix_alignment(
        text(start - CONTEXT_WORDS, start)[::-1],
        source(source_start - CONTEXT_WORDS, source_start)[::-1],
        similarity,
    )
    on, source_on, edits_after = _find_best_prefix_alignment(
        text(end, end + CONTEXT_WORDS),
        source(source_end, source_end + CONTEXT_WORDS),
        similarity,
    )
    in_source = (source_start - source_back, source_end + source_on)
    return Match(
        start - back, end + on, *in_source, n_edits + edits_before + edits_after
    )


def _expand_run_overlaps(
    anchors: Sequence[Match], text: WordReader, source: WordReader
) -> list[Match]:
    """Where an anchor joins two runs of one word: all their overlaps, the longest first."""

    def run(read: WordReader, at: int, word: int) -> tuple[int, int]:
        sides = read(at - 2 * CONTEXT_WORDS, at)[::-1], read(at, at + 2 * CONTEXT_WORDS)
        back, on = (len(list(takewhile(word.__eq__, side))) for side in sides)
        return at - back, at + on

    runs, overlaps = set(), set()
    for anchor in anchors:
        if len(words := set(text(anchor.start, anchor.end))) == 1:
            runs.add(
                run(text, anchor.start, *words)
                + run(source, anchor.source_start, *words)
            )
    for start, end, source_start, source_end in runs:
        for shift in range(source_start - end + 1, source_end - start):
            low = max(start, source_start - shift)
            high = min(end, source_end - shift)
            overlaps.add(Match(low, high, low + shift, high + shift))
    return sorted(overlaps, key=lambda match: (-match.length, match))


def _align_through_anchor(
    anchor: Match, text: WordReader, source: WordReader, matched: int, similarity: float
) -> Iterator[Match]:
    """Of the passages that hold ``anchor``, the one that exceeds the similarity by most words."""
    start, end, source_start, source_end, _ = anchor
    far = 2 * CONTEXT_WORDS
    limit = math.ceil((1 - similarity) * far)
    before = (
        text(start - far, start)[::-1],
        source(source_start - far, source_start)[::-1],
    )
    after = text(end, end + far), source(source_end, source_end + far)
    left = _find_prefix_alignments(*before, limit)
    right = _find_prefix_alignments(*after, limit)
    both = left[:, None] + right
    length = anchor.length + both[..., :2].max(axis=2)
    n_right = length - both[..., 2]
    surplus = np.where(
        n_right >= matched, np.round(n_right - similarity * length, 9), -1
    )
    if surplus.max() >= 0:
        best = np.where(surplus == surplus.max(), length, 0).argmax()
        back, source_back, edits_before = left[best // len(right)].tolist()
        on, source_on, edits_after = right[best % len(right)].tolist()
        in_source = (source_start - source_back, source_end + source_on)
        yield Match(start - back, end + on, *in_source, edits_before + edits_after)


def _find_prefix_alignments(
    a: Sequence[int], b: Sequence[int], limit: int
) -> np.ndarray:
    """The lengths and edits of the prefixes that end in a matching word, and of the empty ones."""
    ends = {(0, 0): 0}
    for edits, front in enumerate(islice(_iter_wavefronts(a, b), limit + 1)):
        for diagonal, i in front.items():
            if min(i, i - diagonal) > 0 and a[i - 1] == b[i - diagonal - 1]:
                ends.setdefault((i, i - diagonal), edits)
    return np.array([(*lengths, edits) for lengths, edits in ends.items()])


def _find_best_prefix_alignment(
    a: Sequence[int], b: Sequence[int], similarity: float
) -> tuple[int, int, int]:
    """The lengths and edits of the prefixes that exceed the similarity by the most words."""
    best, best_surplus = (0, 0, 0), 0.0
    for edits, front in enumerate(_iter_wavefronts(a, b)):
        for diagonal, i in front.items():
            length = min(i, i - diagonal)
            if (surplus := length - edits - similarity * length) > best_surplus:
                best = (i, i - diagonal, edits)
                best_surplus = surplus
        if edits >= best[2] + _MAX_STALLED_EDITS:
            break
    return best


def _iter_wavefronts(a: Sequence[int], b: Sequence[int]) -> Iterator[dict[int, int]]:
    """For 0, 1, 2... edits: how far into ``a`` each diagonal of the alignment matrix gets."""
    front = {0: 0}
    while front:
        following = {}
        for diagonal, i in front.items():
            stop = min(len(a), len(b) + diagonal)
            while i < stop and a[i] == b[i - diagonal]:
                i += 1
            front[diagonal] = i
            for beside, reached in (
                (diagonal, i + 1),
                (diagonal + 1, i + 1),
                (diagonal - 1, i),
            ):
                if following.get(beside, -1) < reached <= min(len(a), len(b) + beside):
                    following[beside] = reached
        yield front
        front = following
