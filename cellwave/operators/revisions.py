"""Select and apply the latest revision of each estimate."""

from pyspark.sql import DataFrame

from cellwave.functions import named, quoted
from cellwave.layout import ESTIMATE_KEY
from cellwave.operators.joins import join_lookup
from cellwave.operators.reshape import union_by_name

HAS_KEY = " AND ".join(f"{column} IS NOT NULL" for column in ESTIMATE_KEY)
RECENCY = "struct(revised_at, revision_id)"


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each estimate, by ``revised_at`` and then ``revision_id``.

    Revisions with a null key column are dropped, and a null ``withdrawn`` defaults to false. This
    uses an aggregation instead of a ranking window, so it also works on streams and frequently
    revised estimates are partially aggregated before the shuffle.
    """
    value_cols = ", ".join(
        quoted(name) for name in revisions.columns if name not in ESTIMATE_KEY
    )
    return (
        revisions.filter(HAS_KEY)
        .fillna({"withdrawn": False})
        .groupBy(*ESTIMATE_KEY)
        .agg(*named(winner=f"max_by(struct({value_cols}), {RECENCY})"))
        .selectExpr(*ESTIMATE_KEY, "winner.*")
    )


def apply_revisions(estimates: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert the latest revisions and drop withdrawn estimates, without persisting the result."""
    unchanged = join_lookup(
        estimates, revisions.select(*ESTIMATE_KEY), ESTIMATE_KEY, "anti"
    )
    upserts = get_latest_revisions(revisions).filter("NOT withdrawn")
    return union_by_name(unchanged, upserts).select(estimates.columns)
