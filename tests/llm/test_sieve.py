from collections import Counter

import pytest

from cellwave.llm.sieve import join_sparse_lookup, sieve


@pytest.fixture
def docs(spark):
    return spark.range(-3, 20_000).selectExpr(
        "if(id < 0, NULL, id) AS doc_id", "'own' AS text"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 20_000, 10).selectExpr(
        "int(id) AS doc_id", "id * 2 AS finding"
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(docs, lookup):
    candidates_df, unmatched_df = sieve(docs, lookup)
    assert candidates_df.filter("doc_id % 10 = 0").count() == 2000
    assert candidates_df.count() == 20_003 - unmatched_df.count() < 2000 + 0.04 * 18_000


@pytest.mark.parametrize(
    "how, max_bits", [("left", 2**29), ("inner", 2**29), ("anti", 3000), ("left", 1000)]
)
def test_sparse_join_matches_regular_join_regardless_of_filter_saturation(
    docs, lookup, as_if_large, monkeypatch, how, max_bits
):
    monkeypatch.setattr("cellwave.llm.sieve.MAX_BITS", max_bits)
    expected = docs.join(lookup, "doc_id", how).collect()
    assert Counter(join_sparse_lookup(docs, lookup, how).collect()) == Counter(expected)
