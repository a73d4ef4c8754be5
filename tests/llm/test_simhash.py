import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from cellwave.llm.rows import read_table
from cellwave.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    link_fingerprints,
    cluster_by_simhash,
)
from tests.llm.support import (
    assert_clashing_columns_survive,
    make_documents,
    generate_text,
    reference_components,
    with_clashing_columns,
    split_words,
)


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 3
    ]


def test_clusters_match_brute_force(spark, sample_dir):
    long_text = generate_text(0, 70_000)
    edge_cases = [
        None,
        "",
        " \n",
        "One",
        "one\tTWO",
        "ÉTÉ a b",
        "été a b",
        "a\xa0b",
        long_text,
        long_text + " more",
    ]
    variants = [generate_text(1, 400 + 3 * step) for step in range(25)]
    texts = [row.text for row in read_table(spark, sample_dir, "documents").collect()]
    fingerprints = dict(enumerate(map(fingerprint, texts + edge_cases + variants)))
    components = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    result = cluster_by_simhash(
        with_clashing_columns(make_documents(spark, texts + edge_cases + variants))
    )
    assert sorted(result.collect()) == [
        (i, f"{fingerprints[i]:016x}", components[i]) for i in fingerprints
    ]
    assert any(
        fingerprints[i] != fingerprints[component]
        for i, component in components.items()
    )


@pytest.mark.parametrize(
    "settings", [SimHashConfig(), SimHashConfig(key_blocks=1, bucket_size=40)]
)
def test_skewed_buckets_preserve_connected_components(spark, as_if_large, settings):
    rng = random.Random(1)
    varying_bits = rng.sample(range(40), 18)
    masks = {
        sum(1 << bit for bit in varying_bits if rng.random() < 0.5) for _ in range(400)
    }
    fingerprints = {
        -12345678901234567 ^ mask: -12345678901234567 ^ mask for mask in masks
    }
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = link_fingerprints(df, settings).collect()
    expected = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert reference_components(fingerprints, edges) == expected
    assert 20 < len(set(expected.values())) < 300


def test_handles_duplicate_rows_and_null_ids(spark):
    text = generate_text(2, 30)
    rows = [(5, text), (5, text), (7, text.upper().replace("É", "é").replace("Ü", "ü"))]
    docs = with_clashing_columns(
        make_documents(spark, [*rows, (None, text), (9, None, None, None)])
    )
    assignments = Counter(
        (row.doc_id, row.component_id) for row in cluster_by_simhash(docs).collect()
    )
    assert assignments == {(5, 5): 2, (7, 5): 1, (None, 5): 1, (9, 9): 1}
    deduplicated_df = drop_near_duplicates(docs)
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        5: 1,
        None: 1,
        9: 1,
    }
    assert_clashing_columns_survive(deduplicated_df, docs)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(make_documents(spark, [])).collect() == []
