"""Synthetic text and small DataFrames for the corpus tests."""

import random
import re
from contextlib import contextmanager

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Internal column names that may collide with columns in the caller's DataFrame.
CLASHING_COLUMNS = (
    "row id place node fingerprint component_id passages cut kept stratum n_words words score "
    "n_uses n_tokens epoch digest host label metadata canonical _right_0 _bucket _salt"
).split()


def generate_text(seed, n_words):
    """Generate random words, varied enough that texts with different seeds share no 5-grams."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouéü"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark, texts):
    """Create a documents DataFrame from texts or ``(doc_id, text[, lang[, source]])`` tuples.

    Plain texts use their index as ``doc_id``.
    """
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
    full_rows = [
        (*(row + ("en", "src0")[len(row) - 2 :]), row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENT_SCHEMA).coalesce(2)


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'own' AS {c}" for c in CLASHING_COLUMNS if c not in df.columns)
    )


def assert_clashing_columns_survive(result_df, input_df):
    assert result_df.dtypes == input_df.dtypes
    assert {row[name] for row in result_df.collect() for name in CLASHING_COLUMNS} == {
        "own"
    }


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def reference_components(ids, edges):
    labels = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@contextmanager
def only_builtin_functions(spark, monkeypatch):
    """Fail if a write or collect in this context uses a Python UDF, cross join or nested loop."""
    df_class, plans = type(spark.range(0)), []

    def capture_plan(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    with monkeypatch.context() as patch:
        patch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
        patch.setattr(df_class, "collect", capture_plan(df_class.collect))
        yield
    assert plans and not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", str(plans)
    )
