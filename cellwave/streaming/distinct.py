"""Deduplicate the estimates stream, in which entire visits can be redelivered."""

from pyspark.sql import DataFrame, SparkSession

from cellwave.functions import AMOUNT, named
from cellwave.sinks.destination import Destination
from cellwave.sources.tables import Tables
from cellwave.streaming.runner import (
    CATCH_UP,
    Pace,
    deduplicate_batch,
    read_stream,
    session_for_large_state,
    start_stream,
    read_or_empty,
    with_occurrence_counts,
)
from cellwave.workspace import exists

DISTINCT = "distinct_estimates"
# The probability of a hash collision among a trillion estimates is below 1e-14.
DIGEST_BITS = 128


def estimate_digest(estimates: DataFrame, n_bits: int = DIGEST_BITS) -> str:
    """Build a SQL expression for the SHA-256 of an estimate, truncated to ``n_bits``.

    All columns except ``received_at`` are hashed. Values are length-prefixed, and -0.0 is
    normalized to 0.0.
    """
    string_exprs = (
        f"string({name} + 0D)" if dtype == "double" else f"string({name})"
        for name, dtype in sorted(estimates.dtypes)
        if name != "received_at"
    )
    fields = ", ".join(
        f"coalesce(octet_length({expr}) || ':' || {expr}, '-')" for expr in string_exprs
    )
    return f"unhex(left(sha2(concat({fields}), 256), {n_bits // 4}))"


def stream_distinct_estimates(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Append deduplicated estimates and return their count and total universe per PSU and wave."""
    output = Destination(spark, destination)
    table = output.appended(DISTINCT)
    session = session_for_large_state(Tables(spark, data_dir), "outlet_estimates")
    estimates = read_stream(Tables(session, data_dir), "outlet_estimates", pace)
    checkpoint_name = f"{DISTINCT}_{DIGEST_BITS}"
    n_bits = DIGEST_BITS
    if exists(spark, output.path(f"_progress/{DISTINCT}")):
        # Legacy checkpoints store full 256-bit digests, so truncated ones would miss duplicates.
        checkpoint_name, n_bits = DISTINCT, 256

    def append_new_rows(batch: DataFrame, batch_id: int) -> None:
        table.append(
            deduplicate_batch(batch).filter("is_new").select(estimates.columns),
            batch_id,
        )

    counted_df = with_occurrence_counts(estimates, estimate_digest(estimates, n_bits))
    start_stream(
        counted_df, checkpoint_name, append_new_rows, output, pace
    ).awaitTermination()
    visits = read_or_empty(table, estimates.schema).groupBy("psu", "wave")
    return visits.agg(*named(n_estimates="count(*)", universe=f"sum({AMOUNT})"))
