"""Matching criteria for repeated passages, and lower bounds on their overlap with the source.

One edit changes at most ``n`` shingles of ``n`` words, which gives a lower bound on the number of
shared shingles (Ukkonen, "Approximate string-matching with q-grams and maximal matches", 1992).
"""

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class PassageRule:
    """Match thresholds: passage length (``min_words``) and aligned word fraction (``similarity``)."""

    min_words: int = 50
    similarity: float = 0.8

    @property
    def matched_words(self) -> int:
        """The minimum number of matching words in a passage."""
        return math.ceil(round(self.similarity * self.min_words, 9))

    @property
    def anchor_words(self) -> int:
        """The number of consecutive unedited words guaranteed in any matching passage."""
        lengths = range(self.min_words, 2 * self.min_words + 1)
        return min(n // (self.max_edits(n) + 1) for n in lengths)

    def has_wing(self, n_words: int) -> bool:
        """Return whether every passage has an anchor with ``n_words`` of context, allowing one edit.

        This holds if, without such an anchor, the unedited runs summed in adjacent pairs could not
        reach the similarity threshold.
        """
        max_run_words = self.anchor_words + n_words - 1
        max_pair_words = max(max_run_words, 2 * (self.anchor_words - 1))
        for n in range(self.min_words, 2 * self.min_words + 1):
            n_pairs, n_unpaired = divmod(self.max_edits(n) + 1, 2)
            if (
                n_pairs * max_pair_words + n_unpaired * max_run_words
                >= n - self.max_edits(n)
            ):
                return False
        return True

    def max_edits(self, n_words: int) -> int:
        """Return the maximum number of edits allowed in a passage of ``n_words`` words."""
        return n_words - math.ceil(round(self.similarity * n_words, 9))

    def shared_shingles(self, size: int) -> int:
        """Return the minimum number of ``size``-word shingles a passage shares with its source."""
        max_changed = size * (1 - self.similarity) * self.min_words
        return max(1, math.ceil(round(self.min_words - size + 1 - max_changed, 9)))
