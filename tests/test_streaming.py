"""Test that streaming results match batch results across reordering, restarts and replays."""

import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from cellwave.registry import QUERIES
from cellwave.session import DEFAULTS
from cellwave.sources.tables import Tables
from cellwave.streaming import Pace, stream_distinct_estimates, stream_file_ingest
from cellwave.streaming.distinct import DISTINCT, estimate_digest
from cellwave.streaming.files import FileIngest
from cellwave.streaming.runner import (
    SCHEMAS,
    deduplicate_batch,
    read_stream,
    start_stream,
    with_occurrence_counts,
)
from tests.support.brute_force import parse_csv_records
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.files import csv_bytes, make_csv_record
from tests.support.session import get_executed_plan, override_conf
from tests.support.tables import create_arrow_table, read_table

ONE_FILE_PER_TRIGGER = Pace(max_files=1)
pytestmark = pytest.mark.usefixtures("stored_plans")


@pytest.fixture
def run_with_mishaps(spark, awkward_dir, tmp_path, destination, monkeypatch):
    """Return a runner that streams a table's rows in random order across three files.

    The query fails after writing the second micro-batch but before committing it, then restarts.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch

    def crash_before_second_commit(writer, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("crashed")

        return original_foreach_batch(writer, write_and_crash)

    def run(query, source_table):
        data_dir = tmp_path / "data"
        (data_dir / f"{source_table}.parquet").mkdir(parents=True)
        for table_path in Path(awkward_dir).iterdir():
            if table_path.stem != source_table:
                (data_dir / table_path.name).symlink_to(table_path)
        rows = read_table(awkward_dir, source_table)
        random.Random(3).shuffle(rows)

        def write_part_file(part_index):
            path = data_dir / f"{source_table}.parquet" / f"{part_index}.parquet"
            pq.write_table(create_arrow_table(source_table, rows[part_index::3]), path)

        write_part_file(0)
        write_part_file(1)
        expect_crash = pytest.raises(StreamingQueryException, match="crashed")
        with monkeypatch.context() as patch, expect_crash:
            patch.setattr(DataStreamWriter, "foreachBatch", crash_before_second_commit)
            query(spark, str(data_dir), destination.folder, pace=ONE_FILE_PER_TRIGGER)
        write_part_file(2)
        return query(
            spark, str(data_dir), destination.folder, pace=ONE_FILE_PER_TRIGGER
        )

    return run


def expected_totals(data_dir):
    files_by_market = defaultdict(list)
    for file in read_table(data_dir, "estimate_files"):
        files_by_market[file["market_id"]].append(file["file_bytes"])
    for market_id, files in files_by_market.items():
        parsed_files = [parse_csv_records(content) for content in set(files)]
        amounts = [
            round(row["UNIVERSE"] or 0) for rows in parsed_files for row in rows or []
        ]
        counts = len(files), len(parsed_files), parsed_files.count(None), len(amounts)
        yield market_id, *counts, sum(amounts)


def test_ingest_processes_each_file_exactly_once(
    run_with_mishaps, awkward_dir, destination
):
    expected = list(expected_totals(awkward_dir))
    assert_same_rows(run_with_mishaps(stream_file_ingest, "estimate_files"), expected)
    ingest = FileIngest(destination)
    assert ingest.records.read().count() == sum(row[4] for row in expected)
    assert_same_rows(ingest.rejected.read().select("market_id"), [(5,), (6,)])


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_stream_handles_empty_source_directory(
    spark, sample_dir, tmp_path, check_query
):
    for table_path in Path(sample_dir).iterdir():
        if table_path.stem in SCHEMAS:
            (tmp_path / table_path.name).mkdir()
        else:
            (tmp_path / table_path.name).symlink_to(table_path)

    def check(name):
        no_input_df, full_df = (
            QUERIES[name](spark, path) for path in (str(tmp_path), sample_dir)
        )
        assert no_input_df.dtypes == full_df.dtypes
        if name == "stream_dashboard":
            expected = full_df.selectExpr(
                *full_df.columns[:3], "0D", "w678_ue_all", "0D", "NULL"
            )
            assert_same_rows(no_input_df, expected)
        else:
            assert no_input_df.collect() == []

    check_query(check)


def test_deduplication_partially_aggregates_in_jvm_before_shuffle(spark, sample_dir):
    estimates_df = Tables(spark, sample_dir).estimates
    counted_df = with_occurrence_counts(estimates_df, estimate_digest(estimates_df))
    plan = get_executed_plan(deduplicate_batch(counted_df))
    assert "Arrow" not in plan
    assert all(
        "partial_" in subplan.splitlines()[1] for subplan in plan.split("Exchange")[1:]
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [("stream_cell_totals", "FileScan"), ("stream_dashboard", "cell_history")],
)
def test_micro_batch_does_not_scan_history_or_all_stored_cells(
    run_with_mishaps, stored_plans, name, unread
):
    run_with_mishaps(QUERIES[name], "outlet_estimates")
    batch_plans = [plan for plan in stored_plans if "ExistingRDD" in plan]
    assert len(batch_plans) >= 3 and not any(unread in plan for plan in batch_plans)


def test_ingest_on_sample_data(spark, larger_sample_dir):
    totals_df = stream_file_ingest(spark, larger_sample_dir)
    assert_same_rows(totals_df, expected_totals(larger_sample_dir))


def test_ingest_picks_up_new_csv_files(spark, tmp_path, destination):
    source_dir = tmp_path / "estimate_files"
    source_dir.mkdir()
    (source_dir / "market_1_wave_8.csv").write_bytes(
        csv_bytes([make_csv_record(2.5)] * 2)
    )
    stream_file_ingest(spark, str(tmp_path), destination.folder)
    (source_dir / "market_1_wave_8 (2).csv").write_bytes(
        csv_bytes([make_csv_record(2.5)] * 2)
    )
    (source_dir / "market_2_wave_8.csv").write_bytes(
        csv_bytes([make_csv_record(2.5)] * 2)
    )

    totals_df = stream_file_ingest(spark, str(tmp_path), destination.folder)

    assert_same_rows(totals_df, [(1, 2, 1, 0, 2, 4), (2, 1, 1, 0, 2, 4)])


def test_stream_reads_table_partitioned_by_wave(spark, sample_dir, tmp_path):
    estimates_df = Tables(spark, sample_dir).estimates
    estimates_df.write.partitionBy("wave").parquet(
        str(tmp_path / "outlet_estimates.parquet")
    )
    result = stream_distinct_estimates(spark, str(tmp_path))
    assert_matches_sql(result, "stream_distinct_estimates", sample_dir)


def test_stream_supports_rocksdb_state_store(spark, awkward_dir):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with override_conf(spark, provider_key, DEFAULTS[provider_key]):
        result = stream_distinct_estimates(spark, awkward_dir)
    assert_matches_sql(result, "stream_distinct_estimates", awkward_dir)


def test_digest_state_uses_rocksdb_and_scales_partitions_with_input_size(
    spark, sample_dir, destination, monkeypatch
):
    n_bytes = Path(sample_dir, "outlet_estimates.parquet").stat().st_size
    monkeypatch.setattr(
        "cellwave.operators.sizing.MAX_BYTES_PER_TASK", n_bytes // 11 + 1
    )
    session = spark.newSession()
    original_conf = session.conf.getAll
    result = stream_distinct_estimates(session, sample_dir, destination.folder)
    assert_matches_sql(result, "stream_distinct_estimates", sample_dir)
    assert len(list(Path(destination.folder).glob("_progress/*/state/0/*/1.zip"))) == 11
    assert session.conf.getAll == original_conf


def test_stream_resumes_from_on_heap_state_with_full_length_digests(
    spark, awkward_dir, tmp_path, destination
):
    source_dir = tmp_path / "outlet_estimates.parquet"
    source_dir.mkdir()
    table = create_arrow_table(
        "outlet_estimates", read_table(awkward_dir, "outlet_estimates")
    )
    pq.write_table(table, source_dir / "first.parquet")
    estimates_df = read_stream(Tables(spark, str(tmp_path)), "outlet_estimates")

    def write_batch(batch_df, batch_id):
        distinct_df = deduplicate_batch(batch_df).select(estimates_df.columns)
        destination.appended(DISTINCT).append(distinct_df, batch_id)

    counted_df = with_occurrence_counts(
        estimates_df, estimate_digest(estimates_df, 256)
    )
    start_stream(counted_df, DISTINCT, write_batch, destination).awaitTermination()
    pq.write_table(table, source_dir / "again.parquet")
    result = stream_distinct_estimates(spark, str(tmp_path), destination.folder)
    assert_matches_sql(result, "stream_distinct_estimates", awkward_dir)
