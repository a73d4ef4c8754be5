import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellwave import InputError
from cellwave.layout import ESTIMATE_HEADERS
from cellwave.operators.sizing import has_many_splits
from cellwave.plans.ingest import promote_header, rejected_inputs, scan_csv
from cellwave.sources.csv_files import parse_estimate_files, read_tool_output
from cellwave.workspace import materialize
from tests.support.brute_force import parse_csv_records
from tests.support.compare import assert_same_rows
from tests.support.files import csv_bytes, make_csv_record, make_estimate_file
from tests.support.session import override_conf
from tests.support.tables import create_df, read_table


def expected_rows(files):
    return [
        (file["file_id"], file["market_id"], *record.values())
        for file in files
        for record in parse_csv_records(file["file_bytes"]) or []
    ]


def parse_estimates(spark, content):
    return parse_estimate_files(
        create_df(spark, "estimate_files", [make_estimate_file(1, 1, content)])
    ).collect()


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_scan_csv_matches_reference_parser(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = expected_rows(read_table(data_dir, "estimate_files"))
    assert expected
    assert_same_rows(scan_csv(spark, data_dir), expected)


# The bodies are deliberately malformed: stray quotes, unclosed quotes and mixed line endings.
@pytest.mark.parametrize("lines_per_chunk", [1, 3, 5000])
@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text(',,""\r\n\\ é1.', max_size=60), min_size=60, max_size=60))
def test_malformed_csv_parsing_matches_reference_parser(
    spark, monkeypatch, lines_per_chunk, bodies
):
    monkeypatch.setattr("cellwave.sources.csv_files.LINES_PER_CHUNK", lines_per_chunk)
    header = b"\r\n\n" + csv_bytes([])
    files = [
        make_estimate_file(n, 1, header + body.encode("latin-1"))
        for n, body in enumerate(bodies)
    ]
    assert_same_rows(
        parse_estimate_files(create_df(spark, "estimate_files", files)),
        expected_rows(files),
    )


def test_long_quoted_field_is_not_truncated(spark):
    text = 'said "back soon",\r\n' * 50_000
    (row,) = parse_estimates(spark, csv_bytes([make_csv_record(1, stratum=text)]))
    assert row.psu_stratum == text


def test_only_finite_decimal_strings_parse_as_numbers(spark):
    valid = {" 1.5 ": 1.5, "+.5": 0.5, "3.": 3, "-2E2": -200, "007": 7}
    invalid = [
        "1d",
        "1f",
        "0x1p3",
        "Infinity",
        "1e999",
        "\t1",
        "1\n",
        "1 000",
        "12,5",
        ".",
        "-",
    ]
    rows = parse_estimates(
        spark,
        csv_bytes([make_csv_record(text, geo=text) for text in [*valid, *invalid]]),
    )
    assert {row.geo_code: row.universe for row in rows} == valid | dict.fromkeys(
        invalid
    )


def test_scan_csv_reads_directory_and_records_rejected_files(
    spark, tmp_path, destination
):
    folder = tmp_path / "estimate_files" / "market=7"
    folder.mkdir(parents=True)
    (folder / "wave 8.CSV").write_bytes(
        csv_bytes([make_csv_record(2.5, outlet="CAFÉ")])
    )
    (folder / "market_9_wave_8.csv").write_bytes(csv_bytes([], ESTIMATE_HEADERS[2:]))
    (folder / "empty.csv").write_bytes(b"")
    (folder / "notes.txt").write_bytes(csv_bytes([make_csv_record(1)]))

    df = scan_csv(spark, str(tmp_path), destination.folder)

    assert_same_rows(
        df.select("market_id", "outtypenm", "universe"), [(7, "CAFÉ", 2.5)]
    )
    assert_same_rows(
        destination.snapshot("rejected_files").read().drop("file_id"),
        [(9, "market_9_wave_8.csv", "missing headers: PSU, PSU_STRATUM")],
    )


def test_read_tool_output_matches_estimate_file_parsing(spark, awkward_dir, tmp_path):
    for file in read_table(awkward_dir, "estimate_files")[:3]:
        path = tmp_path / file["file_name"]
        path.write_bytes(file["file_bytes"])
        expected = [row[2:] for row in expected_rows([file])]
        assert_same_rows(read_tool_output(spark, str(path)), expected)


def test_output_without_quoted_line_breaks_is_split_into_partitions(spark, tmp_path):
    path = tmp_path / "output.csv"
    path.write_bytes(
        csv_bytes([make_csv_record(n, outlet='CAFÉ, "B"') for n in range(1000)])
    )
    with override_conf(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        df = read_tool_output(spark, str(path), quoted_line_breaks=False)
        assert df.rdd.getNumPartitions() > 5
        expected = [('CAFÉ, "B"', n) for n in range(1000)]
        assert_same_rows(df.select("outtypenm", "universe"), expected)


@pytest.mark.parametrize("split_bytes", [97, 1500])
def test_large_output_with_quoted_line_breaks_is_split_into_partitions(
    spark, tmp_path, split_bytes
):
    # The records deliberately cover quoting edge cases, and the random noise is malformed CSV.
    rng = random.Random(split_bytes)
    strata = [
        "U-1",
        'said "soon",\r\n\n"',
        '5" shelf',
        "1,U,G1,x,1,GR,9,1,1,8\n" * 30,
        "\n",
    ]
    content = b"\n" + csv_bytes(
        [make_csv_record(n, stratum=rng.choice(strata)) for n in range(40)]
    )
    content += "".join(rng.choices(',,""\r\n\né1', k=2500)).encode("latin-1") + b"end"
    (tmp_path / "output.csv").write_bytes(content)
    with (
        override_conf(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)),
        override_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"),
    ):
        df = read_tool_output(spark, str(tmp_path / "output.csv"))
        assert df.rdd.getNumPartitions() > 5
        assert_same_rows(df, [record.values() for record in parse_csv_records(content)])


def test_read_tool_output_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(csv_bytes([make_csv_record(1)]))
    (tmp_path / "b.csv").write_bytes(
        csv_bytes([make_csv_record(1)], ESTIMATE_HEADERS[::-1])
    )
    with pytest.raises(Exception, match="different headers"):
        read_tool_output(spark, str(tmp_path)).collect()


def test_large_file_in_large_table_is_parsed_across_partitions(spark, as_if_large):
    row_counts = {1: 40_000, 2: 3}
    files = [
        make_estimate_file(n, 1, csv_bytes([make_csv_record(1)] * count))
        for n, count in row_counts.items()
    ]
    files_df = materialize(
        create_df(spark, "estimate_files", files).coalesce(1), "files"
    )
    with override_conf(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        assert has_many_splits(files_df)
        rows = (
            parse_estimate_files(files_df)
            .selectExpr("file_id", "spark_partition_id()")
            .collect()
        )
    assert Counter(file_id for file_id, _ in rows) == row_counts
    assert len({partition_id for file_id, partition_id in rows if file_id == 1}) > 3


def test_bare_carriage_return_is_not_a_line_separator(spark):
    (row,) = parse_estimates(
        spark, csv_bytes([]) + b"1,U\r1,G1,Upland,1,GR,7,1,0,8\r\n"
    )
    assert (row.psu_stratum, row.universe, row.wave) == ("U\r1", 7, "8")


def test_read_tool_output_rejects_missing_column(spark, tmp_path):
    (tmp_path / "output.csv").write_bytes(csv_bytes([], ESTIMATE_HEADERS[:-1]))
    with pytest.raises(InputError, match="lacks required columns: WAVE"):
        read_tool_output(spark, str(tmp_path / "output.csv"))


def test_rejected_and_empty_online_sheets_are_listed(spark, awkward_dir, destination):
    promote_header(spark, awkward_dir, destination.folder)
    missing_headers_reason = "missing headers: " + ", ".join(ESTIMATE_HEADERS)
    assert_same_rows(
        destination.snapshot("unused_sheets").read(),
        [
            (3, "rejected", missing_headers_reason),
            (4, "rejected", missing_headers_reason),
            (5, "empty", "no data below the header"),
            (99, "rejected", "no header row"),
        ],
    )


def test_rejected_inputs_includes_all_source_types(spark, awkward_dir):
    assert_same_rows(
        rejected_inputs(spark, awkward_dir).filter("reason <> ''").drop("reason"),
        [
            ("estimate_file", 5, "market_5_file_12.csv"),
            ("estimate_file", 6, "market_6_file_13.csv"),
            ("workbook", 4, "market_4 summary.xlsx"),
            *(("online_sheet", None, name) for name in ("3", "4", "5", "99")),
        ],
    )
