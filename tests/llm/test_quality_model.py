import zlib
from itertools import combinations

import numpy as np
import pytest

from cellwave.llm.quality_model import (
    FactorisationMachine,
    SparseFeatures,
    TrainingConfig,
    fit_quality_model,
    score_quality,
)
from cellwave.llm.queries import quality_scores
from cellwave.llm.rows import read_table
from tests.llm.support import (
    collect_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def scores(spark, larger_sample_dir):
    return collect_by_id(quality_scores(spark, larger_sample_dir))


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_linear_time_logits_match_naive_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=30)
    factors = rng.normal(size=(4, 30))
    model = FactorisationMachine(TrainingConfig(), np.array([0.3]), weights, factors)
    columns = rng.permutation(30)[:12]
    values = rng.normal(size=12)
    logits, _ = model.logits(SparseFeatures(np.array([0, 1, 12]), columns, values))
    for logit, row_slice in zip(logits, (slice(0, 1), slice(1, 12))):
        row = list(zip(columns[row_slice], values[row_slice]))
        interactions = [
            factors[:, i] @ factors[:, j] * x * y
            for (i, x), (j, y) in combinations(row, 2)
        ]
        assert logit == pytest.approx(
            0.3 + sum(weights[i] * x for i, x in row) + sum(interactions)
        )


def test_predicts_held_out_labels(spark, larger_sample_dir, scores):
    for doc_id, held_out, score, predicted in scores.values():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    labels = read_table(spark, larger_sample_dir, "labels").collect()
    for quality, min_recall in ((0, 0.8), (1, 0.97)):
        rows = [scores[label.doc_id] for label in labels if label.quality == quality]
        assert (
            np.mean([row.predicted == quality for row in rows if row.held_out])
            >= min_recall
        )


def test_scores_are_independent_of_held_out_labels_metadata_and_row_order(
    spark, larger_sample_dir, scores, tmp_path
):
    docs, labels = (
        read_table(spark, larger_sample_dir, name) for name in ("documents", "labels")
    )
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    masked_df = docs.selectExpr(
        "doc_id", "text", "'xx' AS lang", "'yy' AS source", "n_chars"
    )
    masked_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    for row in quality_scores(spark, str(tmp_path)).collect():
        assert row.score == pytest.approx(scores[row.doc_id].score, abs=1e-9)


def test_learns_interaction_between_words_and_metadata(spark):
    examples = [
        ("yes yes", "en", 1),
        ("ja ja", "de", 1),
        ("yes yes", "de", 0),
        ("ja ja", "en", 0),
    ]
    docs = make_documents(
        spark, [(doc_id, *examples[doc_id % 4][:2]) for doc_id in range(1004)]
    )
    labels = create_labels_df(
        spark, [(doc_id, examples[doc_id % 4][2]) for doc_id in range(1000)]
    )
    result = collect_by_id(
        score_quality(docs, fit_quality_model(docs, labels, TrainingConfig(("lang",))))
    )
    for doc_id in range(1000, 1004):
        assert result[doc_id].score == pytest.approx(examples[doc_id % 4][2], abs=0.2)


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        (0, None, None),
        (1, "", None),
        (2, generate_text(0, 100_000)),
        (3, "$$$"),
        (3, "$$$"),
    ]
    docs = with_clashing_columns(make_documents(spark, [*rows, (None, "$$$")]))
    labels = create_labels_df(
        spark, [(0, None), (1, 0), (1, 1), (2, 1), (3, 0), (3, 0), (None, 1), (9, 1)]
    )
    model = fit_quality_model(
        docs, labels, TrainingConfig(("lang", "n_chars"), steps=30, batch_size=4)
    )
    result = score_quality(docs, model).collect()
    score = dict(result)
    assert (
        len(result) == 6 and score[0] == score[1] and score[None] == score[3] < score[2]
    )


def test_handles_empty_labels_and_documents(spark):
    model = fit_quality_model(make_documents(spark, []), create_labels_df(spark, []))
    assert score_quality(make_documents(spark, ["text"]), model).collect() == [(0, 0.5)]
    assert score_quality(make_documents(spark, []), model).collect() == []
