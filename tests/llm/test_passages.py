import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwave.llm.chaining import Match, chain_matches, edit_distance
from cellwave.llm.passages import find_passages, remove_passages, report_passages
from cellwave.llm.rows import read_table
from tests.llm.support import (
    assert_clashing_columns_survive,
    collect_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
    split_words,
)

PASSAGE = generate_text("passage", 120)
LONG_TEXT = generate_text("long", 60_000)


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_periodic_edits(text):
    """Apply one substitution, insertion and deletion per 36 words to break up long exact matches."""
    words = text.split()
    for i in range(10, len(words) - 30, 36):
        words[i], words[i + 12], words[i + 24] = "changed", f"{words[i + 12]} added", ""
    return " ".join(filter(None, words))


@pytest.fixture(scope="module")
def report(spark):
    words = PASSAGE.split()
    texts = [
        f"{generate_text(0, 40)}\n{PASSAGE}\n{generate_text(10, 40)}",
        f"{generate_text(1, 30)}\n\n{PASSAGE} {generate_text(11, 30)}",
        f"{generate_text(2, 30)} {apply_periodic_edits(PASSAGE)} {generate_text(12, 30)}",
        f"{generate_text(3, 30)} {' '.join(words[:30])}  {generate_text(13, 30)}",
        f"{' '.join(words[:60])} {generate_text(4, 25)} {' '.join(words[60:])}\n",
        " ".join(" ".join(words[i : i + 20]) for i in range(100, -1, -20)),
        PASSAGE,
        None,
        "",
        LONG_TEXT,
        f"new {' '.join(LONG_TEXT.split()[-51:])}",
        "ha " * 300,
        "ha " * 2000,
    ]
    return texts, collect_by_id(
        report_passages(with_clashing_columns(make_documents(spark, texts)))
    )


def test_preserves_first_occurrences_short_overlaps_and_reordered_fragments(report):
    texts, rows = report
    for doc_id in (0, 3, 5, 7, 8, 9, 11):
        assert rows[doc_id] == (doc_id, 0, [], texts[doc_id])


def test_removes_duplicate_passage_at_exact_boundaries(report):
    _, rows = report
    remaining_text = f"{generate_text(1, 30)}\n\n{generate_text(11, 30)}"
    assert rows[1] == (1, 120, [(30, 150, 0, 40, 160, 0)], remaining_text)
    assert (rows[6].text, rows[10].text, rows[12].text) == ("", "new", "")


def test_removes_near_duplicate_passage_as_single_span(report):
    _, rows = report
    assert rows[2].passages == [(30, 150, 0, 40, 160, 9)]
    assert rows[2].text == f"{generate_text(2, 30)} {generate_text(12, 30)}"


def test_preserves_unique_text_between_duplicate_passages(report):
    _, rows = report
    assert (rows[4].text, rows[4].n_removed_words) == (generate_text(4, 25), 120)


def test_finds_all_long_duplicates_without_false_positives(
    spark, sample_dir, as_if_large
):
    rng = random.Random(3)
    lines = [generate_text(f"line {i}", 13 + i) for i in range(4)]
    # Each line first occurs alone, so no short seed points to a document with the full passage.
    synthetic_texts = lines + ["\n".join(rng.choices(lines, k=6)) for _ in range(40)]
    sample_texts = [
        row.text for row in read_table(spark, sample_dir, "documents").collect()
    ]
    words_by_doc = [split_words(text) for text in synthetic_texts + sample_texts]
    covered = set()
    for passage in find_passages(
        make_documents(spark, synthetic_texts + sample_texts)
    ).collect():
        target = words_by_doc[passage.doc_id][passage.start : passage.end]
        source = words_by_doc[passage.source_id][
            passage.source_start : passage.source_end
        ]
        length = max(len(target), len(source))
        assert passage.source_id < passage.doc_id
        assert edit_distance(target, source, passage.n_edits) <= passage.n_edits
        assert length - passage.n_edits >= 0.8 * max(50, length)
        covered |= {(passage.doc_id, pos) for pos in range(passage.start, passage.end)}
    first_doc_by_ngram = {}
    for doc_id, words in enumerate(words_by_doc):
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), doc_id)
                < doc_id
            ):
                assert (
                    sum((doc_id, pos) in covered for pos in range(start, start + 50))
                    >= 40
                )
    assert len(covered) > 3000


def apply_word_edits(words, positions, edit_types):
    """Return a copy of `words` with a substitution, deletion or insertion at each given position."""
    words = list(words)
    for pos, edit_type in zip(positions, edit_types):
        words[pos] = {
            "change": f"new{pos}",
            "drop": "",
            "add": f"new{pos} {words[pos]}",
        }[edit_type]
    return " ".join(words).split()


def test_aligns_repeated_word_runs_at_every_offset(spark):
    def make_text(seed, n_repeats, suffix):
        return f"{generate_text(seed, 70)} {'so ' * n_repeats}{suffix} {generate_text(f'end {seed}', 70)}"

    texts = [
        make_text(0, 200, "a b c x d e f x g h i"),
        make_text(1, 34, "y b c y d e f y g h i"),
    ]
    passages = find_passages(
        make_documents(spark, [*texts, make_text(2, 39, "")])
    ).collect()
    assert passages == [(1, 0, 70, 115, 236, 281, 3)]


def test_finds_all_near_duplicates_within_edit_threshold(spark, monkeypatch):
    monkeypatch.setattr("cellwave.operators.sizing._SPLITS_PER_CORE", 0)
    rng = random.Random(5)
    texts = []
    expected_spans = {}
    for i in range(600):
        words = generate_text(
            f"original {i}", rng.choice([50, 50, 55, 60, 75, 100])
        ).split()
        n_edits = len(words) * rng.choice([5, 10, 15, 20, 20, 30]) // 100
        positions = rng.sample(range(1, len(words) - 1), n_edits)
        edit_types = rng.choices(["change", "drop", "add"], k=len(words))
        if i % 5 == 0:
            positions = range(2, len(words), 5)
            edit_types = edit_types[:1] * len(words)
        elif i % 5 == 1:
            positions = range(20, 20 + n_edits)
        edited = apply_word_edits(words, positions, edit_types)
        for target in (words, edited):
            prefix = generate_text(f"before {len(texts)}", i % 90)
            suffix = generate_text(len(texts), i % 70)
            texts.append(f"{prefix} {' '.join(target)} {suffix}")
        if 5 * levenshtein(words, edited) <= max(len(words), len(edited)):
            expected_spans[len(texts) - 1] = range(i % 90, i % 90 + len(edited))
    covered = set()
    for passage in find_passages(make_documents(spark, texts)).collect():
        target = texts[passage.doc_id].split()[passage.start : passage.end]
        source = texts[passage.source_id].split()[
            passage.source_start : passage.source_end
        ]
        length = max(len(target), len(source))
        assert levenshtein(target, source) <= passage.n_edits
        assert 5 * (length - passage.n_edits) >= 4 * max(50, length)
        covered |= {(passage.doc_id, pos) for pos in range(passage.start, passage.end)}
    n_covered = {
        doc_id: sum((doc_id, pos) in covered for pos in span)
        for doc_id, span in expected_spans.items()
    }
    assert len(expected_spans) > 450
    assert sum(n < 40 for n in n_covered.values()) == 0


def test_finds_near_duplicates_whose_lines_first_occur_separately(spark):
    halves = [generate_text(f"half {i}", 35) for i in range(2)]
    lines = [generate_text(f"frequent line {i}", 10) for i in range(7)]
    padded_lines = [
        f"{generate_text(i, 30)}\n{lines[i % 7]}\n{generate_text(f'end {i}', 30)}"
        for i in range(700)
    ]
    originals = [" ".join(halves), "\n".join(lines), "\n".join(lines[::-1])]
    near_duplicates = [
        " ".join(apply_word_edits(text.split(), [35], ["change"])) for text in originals
    ]
    texts = halves + padded_lines + originals + near_duplicates
    expected = [
        (doc_id, doc_id - 3, 0, 70, 0, 70, 1)
        for doc_id in range(len(texts) - 3, len(texts))
    ]
    assert sorted(find_passages(make_documents(spark, texts)).collect()) == expected


def test_frequent_near_duplicate_is_reported_once_per_document(spark):
    template = generate_text("form", 60).split()
    texts = [
        " ".join(
            f"own{i}" if pos % 10 == 4 else word for pos, word in enumerate(template)
        )
        for i in range(150)
    ]
    # Each fixed fragment first occurs alone, so no first occurrence points to the full template.
    fragments = [" ".join(template[max(0, pos) : pos + 9]) for pos in range(-5, 60, 10)]
    rows = collect_by_id(report_passages(make_documents(spark, fragments + texts)))
    assert [rows[doc_id].n_removed_words for doc_id in sorted(rows)] == [0] * 8 + [
        60
    ] * 149
    assert sum(len(row.passages) for row in rows.values()) == 149


def test_passage_extends_across_dense_edits_to_short_matches(spark):
    edited = apply_word_edits(
        PASSAGE.split(), [*range(4, 10), *range(110, 116)], ["change"] * 12
    )
    rows = collect_by_id(
        report_passages(make_documents(spark, [PASSAGE, " ".join(edited)]))
    )
    assert (rows[1].n_removed_words, rows[1].text) == (120, "")


def test_removal_preserves_columns_and_drops_only_fully_duplicated_documents(
    spark, as_if_large
):
    rows = [
        (1, PASSAGE),
        (1, PASSAGE),
        (2, PASSAGE),
        (None, PASSAGE),
        (3, ""),
        (4, None, None),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*rows, (5, f"{PASSAGE} own words")])
    )
    result = remove_passages(docs)
    assert Counter((row.doc_id, row.text) for row in result.collect()) == Counter(
        [(1, PASSAGE), (None, PASSAGE), (3, ""), (4, None), (5, "own words")]
    )
    assert_clashing_columns_survive(result, docs)


def test_empty_input_returns_no_passages(spark):
    assert report_passages(make_documents(spark, [])).collect() == []


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=12)] * 2, st.integers(0, 8))
def test_edit_distance_matches_reference_levenshtein(a, b, limit):
    distance = levenshtein(a, b)
    assert edit_distance(a, b, limit) == (distance if distance <= limit else math.inf)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 400), st.integers(5, 15)), min_size=1, max_size=25
    )
)
def test_first_chain_has_optimal_score(source_spans):
    matches = [
        Match(20 * i, 20 * i + n, start, start + n)
        for i, (start, n) in enumerate(source_spans)
    ]

    def gap_cost(a, b):
        return 0.05 * (b.start - a.end + b.source_start - a.source_end)

    best_scores = {}
    for b in matches:
        gains = [
            best_scores[a] - gap_cost(a, b)
            for a in best_scores
            if a.source_end <= b.source_start
        ]
        best_scores[b] = b.length + max([0, *gains])
    chains = chain_matches(matches, overlap=0)
    score = sum(m.length for m in chains[0]) - sum(
        map(gap_cost, chains[0], chains[0][1:])
    )
    assert score == pytest.approx(max(best_scores.values()))
    assert sorted(match for chain in chains for match in chain) == matches
