import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb

import pytest

from cellwave.llm.quality_rules import (
    RiskControl,
    allowed_rejections_expr,
    drop_rejected,
    fit_cutoffs,
    evaluate_documents,
)
from cellwave.llm.queries import quality_verdicts
from cellwave.llm.rows import read_table
from tests.llm.support import (
    assert_clashing_columns_survive,
    collect_by_id,
    make_documents,
    only_builtin_functions,
    generate_text,
    with_clashing_columns,
    split_words,
)


def expected_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    counts = Counter(ngrams)
    dup_positions = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(dup_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(dup_positions),
        failed,
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_metrics_match_reference_implementation(spark, sample_dir):
    edge_cases = [
        None,
        "",
        " \n\t",
        "a a a a a a",
        "😀 é\xa0x\x0b<b>",
        "x\r\nx\nx\r\n \n \n\n",
    ]
    boundary_cases = [
        f"{generate_text(1, 5)} {generate_text(2, gap)} {generate_text(1, 5)}"
        for gap in (39, 40)
    ]
    long_text = f"{generate_text(3, 80_000)} {generate_text(3, 7)}"
    sample_texts = [
        row.text for row in read_table(spark, sample_dir, "documents").collect()
    ]
    texts = [*edge_cases, *boundary_cases, long_text, *sample_texts]
    result = evaluate_documents(
        with_clashing_columns(make_documents(spark, texts)), create_labels_df(spark, [])
    )
    expected = [
        (i, *metrics, not metrics[-1])
        for i, metrics in enumerate(map(expected_quality_metrics, texts))
    ]
    assert sorted(row[:8] for row in result.collect()) == expected


def test_allowed_rejections_match_exact_binomial_tail(spark):
    risk = Fraction(1, 20)
    alpha = Fraction(1, 80)
    sample_sizes = [0, 1, 85, 86, 125, 126, 1000, 3000]
    df = spark.createDataFrame([(n,) for n in (*sample_sizes, 1_000_000)], "n bigint")
    actual = dict(
        df.selectExpr("n", allowed_rejections_expr("n", 0.05, 1 / 80)).collect()
    )
    for n in sample_sizes:
        pmf = (comb(n, k) * risk**k * (1 - risk) ** (n - k) for k in range(n // 20 + 1))
        assert actual[n] == sum(tail <= alpha for tail in accumulate(pmf)) - 1
    assert actual[1_000_000] == pytest.approx(50_000 - 2.2414 * 217.94, abs=3)


def test_fits_strictest_cutoffs_within_risk_bound_per_stratum(spark):
    rng = random.Random(5)
    max_symbols = {"plain": 1, "markup": 30, None: 12, "unlabelled": 1}
    strata = list(max_symbols) * 600
    good_rows = [
        (
            doc_id,
            generate_text(doc_id, 40) + "#" * rng.randint(0, max_symbols[stratum]),
            stratum,
        )
        for doc_id, stratum in enumerate(strata)
    ]
    # Synthetic low-quality documents with a symbol-to-word ratio of 0.5.
    bad_rows = [
        (-1 - i, generate_text(-i, 40) + "#" * 20, stratum)
        for i, stratum in enumerate(strata[:4])
    ]
    label_rows = [
        (doc_id, 1)
        for doc_id, _, stratum in good_rows[:1200]
        if stratum != "unlabelled"
    ]
    docs = make_documents(spark, good_rows + bad_rows + good_rows[:40])
    labels = create_labels_df(
        spark, label_rows + label_rows[:9] + [(-1, 1), (-1, 0), (-2, None), (None, 1)]
    )

    cutoffs = collect_by_id(fit_cutoffs(docs, labels))
    assert {(row.n_good, row.n_allowed) for row in cutoffs.values()} == {(300, 7)}
    assert cutoffs.keys() == {"plain", "markup", None}
    assert 0.1 == cutoffs["plain"].many_symbols < cutoffs[None].many_symbols < 0.35
    results = collect_by_id(evaluate_documents(docs, labels))
    assert [results[row[0]].broken_rules for row in bad_rows] == [
        ["many_symbols"],
        [],
    ] * 2
    held_out_rejections = Counter(
        stratum for doc_id, _, stratum in good_rows[1200:] if not results[doc_id].kept
    )
    assert max(held_out_rejections.values(), default=0) <= 0.05 * 300


def test_calibrated_rules_reject_low_quality_documents_missed_by_base_rules(
    spark, larger_sample_dir, monkeypatch
):
    with only_builtin_functions(spark, monkeypatch):
        results = collect_by_id(quality_verdicts(spark, larger_sample_dir))
    accepted = {0: [], 1: []}
    for label in read_table(spark, larger_sample_dir, "labels").collect():
        if (row := results[label.doc_id]).stratum == "en" and not row.base_failed:
            accepted[label.quality].append(row.kept)
    assert sum(accepted[1]) >= 0.95 * len(accepted[1]) and sum(
        accepted[0]
    ) <= 0.2 * len(accepted[0])


def test_filtering_preserves_columns_duplicate_rows_and_values_at_cutoff(spark):
    boundary_row = (1, generate_text(1, 20) + "##")
    rows = [
        boundary_row,
        boundary_row,
        (None, generate_text(2, 20)),
        (3, generate_text(3, 20) + "###"),
        (4, None, None),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    control = RiskControl(risk=0.9, confidence=0.8)
    filtered_df = drop_rejected(
        docs, fit_cutoffs(docs, create_labels_df(spark, [(1, 1)]), control), control
    )
    assert Counter(row.doc_id for row in filtered_df.collect()) == {1: 2, None: 1}
    assert_clashing_columns_survive(filtered_df, docs)


def test_empty_input_returns_no_results(spark):
    assert (
        evaluate_documents(
            make_documents(spark, []), create_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )
