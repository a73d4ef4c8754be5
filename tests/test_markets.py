from pathlib import Path

import pytest

from cellwave.plans.markets import (
    market_dashboards,
    market_input_checks,
    read_market_table,
)
from cellwave.registry import QUERIES
from cellwave.sinks.published import open_table
from cellwave.sinks.tables import KeyedTable
from tests.support import files
from tests.support.brute_force import compute_market_consolidation, load_markets
from tests.support.compare import assert_same_rows
from tests.support.tables import write_tables

parametrize_raw_file_queries = pytest.mark.parametrize(
    "name",
    [
        "scan_workbooks",
        "split_map_sheets",
        "read_summary_sheets",
        "market_input_checks",
        "market_cell_summary",
        "pair_catalog",
        "market_dashboards",
        "market_cell_long",
        "market_contributions",
        "market_region_figures",
    ],
)

SUMMARY_SHEET = files.summary_sheet(
    ["W1_UE_all"], [["North", "Urban", "Grocery", 30, 10, 12]]
)
MAP = files.map_sheet([("W1_UE_all", "FMCG")])
VALID_WORKBOOK = files.xlsx_bytes(Summary=SUMMARY_SHEET, MAP=MAP)
pytestmark = pytest.mark.usefixtures("stored_plans")


def assert_matches_brute_force(spark, query_name, data_dir):
    markets = load_markets(data_dir).items()
    expected = [
        (market_id, *row)
        for market_id, market in markets
        for row in getattr(market, query_name)()
    ]
    assert expected
    assert_same_rows(QUERIES[query_name](spark, data_dir), expected)


def write_market_files(folder, market_id, universe, workbook_bytes=VALID_WORKBOOK):
    for name in ("estimate_files", "workbooks"):
        (folder / name).mkdir(parents=True, exist_ok=True)
    estimates = files.csv_bytes([files.make_csv_record(universe)])
    (folder / "estimate_files" / f"market_{market_id}_wave_8.csv").write_bytes(
        estimates
    )
    (folder / "workbooks" / f"market_{market_id} summary.xlsx").write_bytes(
        workbook_bytes
    )


def select_absolute_differences(deltas_df):
    return deltas_df.select("market_id", "absolute_difference_value")


@parametrize_raw_file_queries
def test_matches_brute_force_on_sample_data(spark, larger_sample_dir, check_query):
    check_query(lambda name: assert_matches_brute_force(spark, name, larger_sample_dir))


@parametrize_raw_file_queries
def test_large_data_plans_match_brute_force_on_edge_cases(
    spark, awkward_dir, as_if_large, check_query
):
    check_query(lambda name: assert_matches_brute_force(spark, name, awkward_dir))


def test_input_checks_report_root_causes_without_cascading_errors(spark, tmp_path):
    summary_without_chain = [[name for name in SUMMARY_SHEET[0] if name != "CHAIN"]]
    reordered_map = [[*MAP[0][2:4], *MAP[0][:2], *MAP[0][4:]], [None] * 6 + ["Ghost"]]
    invalid_catalog_map = files.map_sheet(
        [("Ghost", "BEV"), ("W1_UE_all", "FMCG"), (" W1_UE_all\xa0", "TOB")]
    )
    workbooks = {
        1: VALID_WORKBOOK,
        2: files.xlsx_bytes(Summary=summary_without_chain, Map=MAP),
        3: files.xlsx_bytes(Notes=[["a"]]),
        4: files.xlsx_bytes(Summary=summary_without_chain, MAP=reordered_map),
        5: files.xlsx_bytes(
            Summary=[[*SUMMARY_SHEET[0], "Bev_W8910 ", "tob_w8910"]],
            MAP=invalid_catalog_map,
        ),
        6: VALID_WORKBOOK,
    }
    data_dir = write_tables(
        tmp_path,
        workbooks=[files.workbook(*item) for item in workbooks.items()],
        estimate_files=[
            files.make_estimate_file(n, n, files.csv_bytes([]))
            for n in (1, 2, 3, 4, 5, 7)
        ],
    )
    assert_same_rows(
        market_input_checks(spark, data_dir),
        [
            (2, "missing_sheet", "MAP"),
            (3, "missing_sheet", "MAP"),
            (3, "missing_sheet", "Summary"),
            *((4, "missing_column", name) for name in ["CHAIN", *MAP[0][:4]]),
            (5, "unknown_measure", "Ghost"),
            (5, "repeated_measure", "W1_UE_all"),
            (5, "cycle_present", "Bev_W8910"),
            (6, "no_estimates", ""),
            (7, "no_workbook", ""),
        ],
    )


def test_input_checks_report_duplicate_workbook_and_missing_market_id(spark, tmp_path):
    write_market_files(tmp_path, 1, 5)
    write_market_files(tmp_path, "unknown", 5)
    (tmp_path / "workbooks" / "market_1 summary (2).xlsx").write_bytes(VALID_WORKBOOK)
    assert_same_rows(
        market_input_checks(spark, str(tmp_path)),
        [(1, "several_workbooks", ""), (None, "no_market_id", "")],
    )


@pytest.mark.parametrize("keep_last_good", [False, True])
def test_rerun_overwrites_only_selected_markets(
    spark, tmp_path, destination, keep_last_good
):
    for market_id in (1, 2, 3, 4):
        write_market_files(tmp_path, market_id, 10)
    write_market_files(tmp_path, 5, 10, b"cut off")
    market_dashboards(spark, str(tmp_path), destination.folder)

    write_market_files(tmp_path, 1, 11)
    write_market_files(tmp_path, 2, 12)
    write_market_files(
        tmp_path,
        3,
        13,
        files.xlsx_bytes(Summary=SUMMARY_SHEET, MAP=files.map_sheet([])),
    )
    write_market_files(tmp_path, 4, 14, b"cut off")
    write_market_files(tmp_path, 5, 15)
    deltas_df = market_dashboards(
        spark,
        str(tmp_path),
        destination.folder,
        only=[2, 3, 4, 5],
        keep_last_good=keep_last_good,
    )

    assert_same_rows(
        select_absolute_differences(deltas_df),
        [(1, 20), (2, 18), (5, 15), *[(4, 20)] * keep_last_good],
    )
    skipped_df = destination.keyed("skipped_markets", ["market_id"]).read()
    assert_same_rows(skipped_df, [(4, "unreadable_workbook", "")])


def test_full_rerun_matches_fresh_run_and_writes_each_table_once(
    spark, tmp_path, destination
):
    before_dir = tmp_path / "before"
    after_dir = tmp_path / "after"
    for market_id in (1, 2, 3):
        write_market_files(before_dir, market_id, 10)
    write_market_files(after_dir, 1, 11)
    write_market_files(after_dir, 2, 12, b"cut off")
    market_dashboards(spark, str(before_dir), destination.folder)

    deltas_df = market_dashboards(spark, str(after_dir), destination.folder)

    assert_same_rows(select_absolute_differences(deltas_df), [(1, 19)])
    versions = {folder.name for folder in Path(destination.folder).glob("*/*")}
    assert versions == {"00000001-full", "00000002-full"}


@pytest.mark.parametrize("data", ["larger_sample_dir", "awkward_dir"])
def test_consolidation_aggregates_each_comparison_across_its_markets(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        QUERIES["market_consolidation"](spark, data_dir),
        compute_market_consolidation(data_dir),
    )


def test_interrupted_run_recovers_on_retry(spark, tmp_path, destination, monkeypatch):
    write_market_files(tmp_path, 1, 20)
    original_replace = KeyedTable.replace

    def fail_on_region_table(table, *args):
        if table.path.endswith("region_table"):
            raise OSError("stopped")
        original_replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(KeyedTable, "replace", fail_on_region_table)
        market_dashboards(spark, str(tmp_path), destination.folder)
    deltas_df = market_dashboards(spark, str(tmp_path), destination.folder)

    assert_same_rows(select_absolute_differences(deltas_df), [(1, 10)])
    assert_same_rows(
        open_table(spark, destination.path("wave_deltas")).read(), deltas_df
    )
    (region_row,) = read_market_table(destination, "region_table", 1).collect()
    assert list(region_row.asDict().items()) == [
        ("std_mbd", "North"),
        ("urbanity", "Urban"),
        ("W1_UE_all", 30),
        ("W8910_UE_all", 20),
        ("Bev_W8910", 20),
        ("Tob_W8910", 0),
        ("CBA_PREV_COUNTS", 10),
        ("CBA_CURR_YR", 12),
        ("% CBA Growth", pytest.approx(0.2)),
        ("W1_UE_all vs W8910_UE_all", 10),
        ("% W1_UE_all vs W8910_UE_all", 50),
        ("W1_UE_all_UniContri", 100),
        ("W8910_UE_all_UniContri", 100),
    ]
    long_df = read_market_table(destination, "cell_long", 1)
    assert "is_chain" in long_df.columns and "liquor_reported" not in long_df.columns
    assert long_df.count() == 3
