"""Ingest each market's CSV files as they arrive, skipping duplicate deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellwave.functions import AMOUNT
from cellwave.operators.reshape import union_by_name
from cellwave.operators.totals import sum_by
from cellwave.parallel import run_concurrently
from cellwave.sinks.destination import Destination
from cellwave.sources.csv_files import parse_estimate_files, rejected_files
from cellwave.sources.tables import Tables
from cellwave.streaming.runner import (
    CATCH_UP,
    Pace,
    deduplicate_batch,
    cached,
    read_stream,
    session_for_large_state,
    start_stream,
    read_or_empty,
    with_occurrence_counts,
)

_INGEST_METRICS = ("n_files", "n_deliveries", "n_rejected", "n_records", "universe")


class FileIngest:
    """Streaming file ingestion that stores parsed records, rejected files and ingest metrics.

    Files are deduplicated by market and content, regardless of file name or arrival time. Each
    distinct file counts as one delivery.
    """

    def __init__(self, destination: Destination) -> None:
        self._destination = destination
        self.records = destination.appended("ingested_records")
        self.rejected = destination.appended("ingest_rejects")
        self._counts = destination.appended("ingest_tally")

    def start(self, files: DataFrame, pace: Pace = CATCH_UP) -> StreamingQuery:
        """Start ingesting a stream of ``files``. The state store holds one digest per delivery."""
        counted_df = with_occurrence_counts(
            files, "struct(market_id, unhex(sha2(file_bytes, 256)) AS bytes)"
        )
        return start_stream(
            counted_df, "file_ingest", self._store_batch, self._destination, pace
        )

    def tally(self) -> DataFrame:
        """Return the file, delivery, reject and record counts and total universe per market."""
        bigint_fields = "".join(
            f"{name} bigint, " for name in ("market_id", *_INGEST_METRICS[:-1])
        )
        metrics = read_or_empty(self._counts, f"{bigint_fields}universe double")
        return sum_by(metrics, ["market_id"], _INGEST_METRICS).fillna(
            0, _INGEST_METRICS
        )

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(deduplicate_batch(batch)) as files:
            new_files = files.filter("is_new")
            writes = (
                partial(self.records.append, parse_estimate_files(new_files), batch_id),
                partial(self.rejected.append, rejected_files(new_files), batch_id),
            )
            run_concurrently(batch.sparkSession, writes)
            self._counts.append(self._count_batch(files, batch_id), batch_id)

    def _count_batch(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Compute a batch's metrics per market, reading back its stored records and rejects."""
        files = batch.selectExpr(
            "market_id", "n_copies AS n_files", "int(is_new) AS n_deliveries"
        )
        rejects = self.rejected.read_batch(batch_id).selectExpr(
            "market_id", "1 AS n_rejected"
        )
        records = self.records.read_batch(batch_id).selectExpr(
            "market_id", "1 AS n_records", f"{AMOUNT} AS universe"
        )
        return sum_by(
            union_by_name(files, rejects, records), ["market_id"], _INGEST_METRICS
        )


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest estimate files into a table as they arrive and return the metrics per market."""
    ingest = FileIngest(Destination(spark, destination))
    session = session_for_large_state(Tables(spark, data_dir), "estimate_files")
    files = read_stream(Tables(session, data_dir), "estimate_files", pace)
    ingest.start(files, pace).awaitTermination()
    return ingest.tally()
