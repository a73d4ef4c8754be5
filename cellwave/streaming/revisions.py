"""Maintain the latest revision of each estimate from an out-of-order stream."""

from pyspark.sql import DataFrame, SparkSession

from cellwave.functions import finite
from cellwave.layout import ESTIMATE_KEY
from cellwave.operators.revisions import get_latest_revisions
from cellwave.sinks.destination import Destination
from cellwave.sources.tables import Tables
from cellwave.streaming.runner import (
    CATCH_UP,
    Pace,
    read_stream,
    start_stream,
    read_or_empty,
)

LATEST = "latest_revisions"


def stream_revisions(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert the latest revision of each estimate, including withdrawals, and return the table."""
    output = Destination(spark, destination)
    table = output.keyed(LATEST, ESTIMATE_KEY)
    revisions = read_stream(
        Tables(spark, data_dir), "estimate_revisions", pace
    ).selectExpr(
        *ESTIMATE_KEY,
        "revision_id",
        "revised_at",
        "withdrawn",
        f"if(withdrawn, NULL, {finite('universe')}) AS universe",
    )
    latest_df = get_latest_revisions(revisions)
    query = start_stream(
        latest_df, LATEST, lambda df, _: table.upsert(df), output, pace
    )
    query.awaitTermination()
    return read_or_empty(table, latest_df.schema)
