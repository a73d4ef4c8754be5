"""Aggregate fieldwork progress by province and visit week, including late-arrival metrics."""

from pyspark.sql import DataFrame, SparkSession

from cellwave.functions import AMOUNT, named
from cellwave.sinks.destination import Destination
from cellwave.sources.tables import Tables
from cellwave.streaming.runner import (
    CATCH_UP,
    Pace,
    read_stream,
    start_stream,
    read_or_empty,
)

PROGRESS = "fieldwork_progress"


def weekly_progress(estimates: DataFrame, late_after_hours: int = 72) -> DataFrame:
    """Count estimates and sum their universe per province and week (Monday to Sunday).

    Accepts a batch or streaming DataFrame.
    """
    is_late = f"received_at > surveyed_at + INTERVAL {late_after_hours:d} HOURS"
    return (
        estimates.filter("surveyed_at IS NOT NULL")
        .groupBy("governerate", *named(week_start="trunc(date(surveyed_at), 'week')"))
        .agg(
            *named(
                n_estimates="count(*)",
                universe=f"sum({AMOUNT})",
                n_late=f"count_if({is_late})",
                late_universe=f"sum(if({is_late}, {AMOUNT}, 0))",
            )
        )
    )


def stream_fieldwork_progress(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Track fieldwork per province and week. Late-arriving rows update their visit week."""
    output = Destination(spark, destination)
    table = output.keyed(PROGRESS, ["governerate", "week_start"])
    weekly_df = weekly_progress(
        read_stream(Tables(spark, data_dir), "outlet_estimates", pace)
    )
    query = start_stream(
        weekly_df, PROGRESS, lambda df, _: table.upsert(df), output, pace
    )
    query.awaitTermination()
    return read_or_empty(table, weekly_df.schema)
