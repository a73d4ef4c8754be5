import random
from collections import Counter
from dataclasses import replace

import pytest

from cellwave.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    sample_mixture,
    compute_leaf_budgets,
    mix_documents,
)
from tests.llm.support import (
    assert_clashing_columns_survive,
    make_documents,
    only_builtin_functions,
    generate_text,
    with_clashing_columns,
)

MIXTURE = MixtureConfig(
    levels=(
        MixtureLevel("domain", "left(source, 1)", {"x": 0}),
        MixtureLevel("lang", "lang", {"en": 3}),
        MixtureLevel("source", "source"),
    )
)


@pytest.mark.parametrize(
    "total, expected",
    [
        (32, {"a1": 6, "a2": 6, "a3": 4, "b1": 16}),
        (400, {"a1": 20, "a2": 130, "a3": 50, "b1": 200}),
        (800, {"a1": 20, "a2": 200, "a3": 180, "b1": 400}),
        (2000, {"a1": 20, "a2": 200, "a3": 400, "b1": 1380}),
        (9000, {"a1": 20, "a2": 200, "a3": 400, "b1": 2000}),
    ],
)
def test_unused_budget_is_redistributed_to_siblings_before_ancestors(
    spark, total, expected
):
    leaves = [
        ("en", "a1", 10),
        ("en", "a2", 100),
        ("de", "a3", 200),
        (None, "b1", 1000),
    ]
    rows = [
        (doc_id, "w " * n, lang, source)
        for doc_id, (lang, source, n) in enumerate(leaves)
    ]
    docs = make_documents(spark, [*rows, (9, "w " * 500, "en", "x1")])
    budgets = compute_leaf_budgets(docs, replace(MIXTURE, total_tokens=total))
    assert {row.source: row.leaf_budget for row in budgets.collect()} == expected


def test_each_leaf_samples_in_epoch_order_until_budget_is_met(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(2)
    languages = ["en", "de", None]
    sources = ["a1"] * 8 + ["a2", "b1", "b2", None]
    rows = [
        (doc_id, "w " * rng.randint(1, 90), rng.choice(languages), rng.choice(sources))
        for doc_id in range(600)
    ]
    docs = make_documents(spark, rows)
    with only_builtin_functions(spark, monkeypatch):
        samples = sample_mixture(docs, replace(MIXTURE, max_epochs=3, seed=7)).collect()
    budgets = {(row.lang, row.source): row.leaf_budget for row in samples}
    assert sum(budgets.values()) == sum(len(text.split()) for _, text, _, _ in rows)

    epochs = docs.selectExpr("*", "explode(array(0, 1, 2)) AS epoch")
    sort_keys = epochs.selectExpr(
        "epoch", "xxhash64(7L, epoch, doc_id)", "doc_id"
    ).collect()
    expected = []
    for epoch, sample_hash, doc_id in sorted(sort_keys):
        _, text, lang, source = rows[doc_id]
        if budgets[lang, source] > 0:
            budgets[lang, source] -= len(text.split())
            expected.append((epoch, sample_hash, doc_id))
    assert sorted((row.epoch, row.lot, row.doc_id) for row in samples) == expected
    assert {row.epoch for row in samples} == {0, 1, 2}


def test_mix_documents_returns_one_row_per_sample(spark):
    edge_cases = [
        (2, None),
        (3, ""),
        (None, "no id"),
        (4, generate_text(0, 50_000), None, None),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [(1, "a b"), (1, "a b"), *edge_cases])
    )
    mixed_df = mix_documents(docs, replace(MIXTURE, total_tokens=10**12))
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 2, 4: 2}
    assert_clashing_columns_survive(mixed_df, docs)


def test_empty_input_returns_no_samples(spark):
    assert sample_mixture(make_documents(spark, []), MIXTURE).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="lang"):
        MixtureLevel("lang", "lang", {"en": -1})
