"""Tests for the dashboard job, using a dataset small enough to verify by hand."""

import csv
from pathlib import Path

import pytest

from cellwave import FOOD, Cycle, Family, InputError
from cellwave.plain_sql import get_query_sql
from cellwave.plans import dashboard
from cellwave.sinks.destination import Destination
from cellwave.sinks.tables import SnapshotTable
from tests.support import files
from tests.support.compare import assert_same_rows, connect_duckdb
from tests.support.tables import (
    make_cell,
    estimate,
    make_mapping_tables,
    add_row_numbers,
    make_revision,
    write_tables,
)

W3 = Cycle("W3")
TABLES = ("cell_long", "wave_deltas", "contributions", "region_table")
CATALOG = {
    "W1_UE_all": "FMCG",
    "W2_UE_all": "FMCG",
    "Bev_W2": "BEV",
    "Tob_W2": "TOB",
    "Food_W2": "FOOD",
}
EXPECTED_EXPORT_SUMMARY = [
    ("cell_long", 18, 212),
    ("wave_deltas", 12, 49),
    ("contributions", 9, 300),
    ("region_table", 3, 50),
]


def write_example_tables(folder, catalog=tuple(CATALOG.items())):
    fields = (
        "psu_stratum",
        "geo_code",
        "outtypenm",
        "universe",
        "bev_hand",
        "cig_hand",
    )
    estimates = [
        ("U-1", "G1", "GR", 10.5, 1, 0),
        ("U-2-x", "G1", "GR", 11.5, 1, 1),
        ("U", "G1", "KI", 8.4, 0, 1),
        ("R-1", "G2", "GR", 19.6, 0, None),
        ("R-1", "G2", "GR", None, 1, 0),
        ("R-2", "G2", "KI", 7, 1, 1),
        ("U-1", "G9", "GR", 100, 1, 1),
        (None, "G1", "GR", 100, 1, 1),
        ("U-1", None, "GR", 100, 1, 1),
    ]

    def make_measures(*values):
        return dict(zip([*CATALOG, "cba_prev_counts", "cba_curr_yr"], values))

    history = [
        make_cell(
            "North",
            "Urban",
            "Grocery",
            is_chain="Y",
            **make_measures(20, 18, 11, 6, 4, 10, 12),
        ),
        make_cell(
            "North", "Urban", "Kiosk", **make_measures(10, 6, 0, 4, None, 10, 13)
        ),
        make_cell(
            "South",
            "Rural",
            "Grocery",
            is_chain="N",
            **make_measures(15, 16, 5, None, None, 0, 4),
        ),
        make_cell(
            "West",
            "Rural",
            "Kiosk",
            std_mbd=None,
            is_chain=" N ",
            **make_measures(5, 0, -1),
        ),
    ]
    return write_tables(
        folder,
        list(CATALOG),
        outlet_estimates=[
            estimate(food_hand=1, **dict(zip(fields, row))) for row in estimates
        ],
        cell_history=add_row_numbers(history),
        **make_mapping_tables(catalog=catalog),
    )


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_example_tables(tmp_path_factory.mktemp("example"))


def read_tab(tab):
    """Read a tab's CSV files without Spark and return its header and records."""
    records = []
    for path in sorted(Path(tab.current_folder()).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        records += rows
    return header, records


def test_cell_totals_round_each_estimate_and_distinguish_null_from_zero(spark, example):
    assert_same_rows(
        dashboard.cell_summary(spark, example, W3).select("cellname", *W3.measures),
        [
            ("North Urban Grocery", 22, 22, 12),
            ("North Urban Kiosk", 8, None, 8),
            ("South Rural Grocery", 20, 0, None),
            ("West Rural Kiosk", None, None, None),
        ],
    )


def test_output_tables_match_hand_calculated_values(spark, example, destination):
    export_summary = dashboard.dashboard_refresh(spark, example, destination.folder, W3)
    long_df, deltas_df, contributions_df, wide_df = (
        destination.snapshot(name).read() for name in TABLES
    )

    assert_same_rows(export_summary, EXPECTED_EXPORT_SUMMARY)
    assert list(zip(wide_df.columns, *wide_df.orderBy("std_mbd").collect())) == [
        ("std_mbd", "0", "North", "South"),
        ("urbanity", "Rural", "Urban", "Rural"),
        ("W1_UE_all", 5, 30, 15),
        ("W2_UE_all", 0, 24, 16),
        ("W3_UE_all", 0, 30, 20),
        ("Bev_W2", -1, 11, 5),
        ("Bev_W3", 0, 22, 0),
        ("Tob_W2", 0, 10, 0),
        ("Tob_W3", 0, 20, 0),
        ("cba_prev_counts", 0, 20, 0),
        ("cba_curr_yr", 0, 25, 4),
        ("cba_growth", None, 0.25, None),
        ("W1_UE_all_vs_W2_UE_all", 5, 6, -1),
        ("W2_UE_all_vs_W3_UE_all", 0, -6, -4),
        ("Bev_W2_vs_Bev_W3", -1, -11, 5),
        ("Tob_W2_vs_Tob_W3", 0, -10, 0),
        ("pct_W1_UE_all_vs_W2_UE_all", None, 25, -6.25),
        ("pct_W2_UE_all_vs_W3_UE_all", None, pytest.approx(-20), pytest.approx(-20)),
        ("pct_Bev_W2_vs_Bev_W3", None, -50, None),
        ("pct_Tob_W2_vs_Tob_W3", None, -50, None),
        ("W1_UE_all_unicontri", 10, 60, 30),
        ("W2_UE_all_unicontri", 0, 60, 40),
        ("W3_UE_all_unicontri", 0, 60, 40),
    ]
    zero_denominator_row = (
        "South",
        "Rural",
        "Bev_W2 vs Bev_W3",
        "BEV",
        "% Bev_W2 vs Bev_W3",
        "BEV",
        5,
        0,
    )
    assert zero_denominator_row in deltas_df.collect()
    assert ("North", "Urban", "W1_UE_all_UniContri", 60) in contributions_df.collect()
    kiosk_row = (
        3,
        "North Urban Kiosk",
        "North",
        "Urban",
        "Kiosk",
        "0",
        "Tob_W3",
        8,
        "TOB",
    )
    assert kiosk_row in long_df.collect()


def test_refresh_fully_overwrites_larger_previous_output(
    spark, example, sample_dir, destination
):
    dashboard.dashboard_refresh(spark, sample_dir, destination.folder)
    dashboard.dashboard_refresh(spark, example, destination.folder, W3)
    counts = [(name, destination.snapshot(name).read().count()) for name in TABLES]
    assert counts == [row[:2] for row in EXPECTED_EXPORT_SUMMARY]


def test_interrupted_refresh_recovers_on_retry(
    spark, example, destination, monkeypatch
):
    original_replace = SnapshotTable.replace

    def fail_on_contributions(table, df):
        failing_df = df.filter("assert_true(rand() > 1, 'stopped') IS NULL")
        original_replace(
            table, failing_df if table.path.endswith("contributions") else df
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(SnapshotTable, "replace", fail_on_contributions)
        dashboard.dashboard_refresh(spark, example, destination.folder, W3)

    assert not destination.snapshot("contributions").exists()
    assert_same_rows(
        dashboard.dashboard_refresh(spark, example, destination.folder, W3),
        EXPECTED_EXPORT_SUMMARY,
    )


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("outlet_estimates", "wave"),
        ("cell_history", "cba_curr_yr"),
        ("map_sheet", "outlet_label"),
    ],
)
def test_missing_column_fails_before_any_write(spark, example, tmp_path, table, column):
    input_path = str(tmp_path / "faulty")
    output_dir = tmp_path / "output"
    spark.read.parquet(f"{example}/{table}.parquet").drop(column).write.parquet(
        input_path
    )
    with pytest.raises(InputError, match=f"{table} lacks required columns: {column}"):
        dashboard.dashboard_refresh(
            spark, example, str(output_dir), W3, {table: input_path}
        )
    assert not output_dir.exists()


def test_rejects_cycle_already_in_history(spark, example):
    with pytest.raises(InputError, match="already holds cycle w2"):
        dashboard.cell_summary(spark, example, Cycle("w2"))


def test_invalid_catalog_is_logged_and_raises_in_strict_mode(spark, tmp_path, caplog):
    catalog_entries = [
        ("W2_UE_all", "FMCG"),
        ("Ghost", "BEV"),
        ("Bev_W3", "BEV"),
        (" W2_UE_all", "TOB"),
    ]
    data_dir = write_example_tables(
        tmp_path / "data", [*catalog_entries, ("W1_UE_all\xa0", "FMCG")]
    )

    assert_same_rows(
        dashboard.extend_catalog(spark, data_dir, W3),
        [
            ("W2_UE_all", "FMCG", 1, "W1_UE_all"),
            ("W1_UE_all", "FMCG", 2, "W3_UE_all"),
            ("Bev_W3", "BEV", 3, None),
            ("Tob_W3", "TOB", 4, None),
            ("W3_UE_all", "FMCG", 5, None),
        ],
    )
    for message in (
        "'W2_UE_all' is listed 2 times",
        "'Ghost' is not a measure",
        "'Bev_W3' belongs",
    ):
        assert message in caplog.text
    with pytest.raises(InputError, match="Ghost"):
        dashboard.dashboard_refresh(
            spark, data_dir, str(tmp_path / "output"), W3, strict=True
        )
    assert not (tmp_path / "output").exists()


def test_skips_large_number_of_unknown_catalog_names(spark, tmp_path, caplog):
    unknown_entries = [(f"junk {n}", "FMCG") for n in range(20_000)]
    data_dir = write_example_tables(tmp_path, [*unknown_entries, *CATALOG.items()])
    assert_same_rows(
        dashboard.dashboard_refresh(spark, data_dir, cycle=W3), EXPECTED_EXPORT_SUMMARY
    )
    assert "'junk 0' is not" in caplog.text and "19,977 further names" in caplog.text


def test_restatement_lists_metrics_changed_by_revision(spark, tmp_path, destination):
    history = add_row_numbers(
        [make_cell(w678_ue_all=8), make_cell("South", w678_ue_all=8)]
    )
    data_dir = write_tables(
        tmp_path / "data",
        outlet_estimates=[estimate(bev_hand=1), estimate(psu=2, geo_code="G2")],
        estimate_revisions=[make_revision(1, day=1, cig_hand=1)],
        cell_history=history,
        **make_mapping_tables(catalog=[("w678_ue_all", "FMCG")]),
    )
    expected = [
        ("cell_long", 2, "bev_w8910", "universe", "removed", 10, None),
        ("cell_long", 2, "tob_w8910", "universe", "added", None, 10),
        ("region_table", None, None, "bev_w8910", "changed", 10, 0),
        ("region_table", None, None, "tob_w8910", "changed", 0, 10),
    ]
    for versions_to_keep in (0, 1):
        changes_df = dashboard.dashboard_restatement(
            spark, data_dir, destination.folder, keep=versions_to_keep
        )
        assert_same_rows(changes_df.drop("std_mbd", "urbanity"), expected)
        assert [len(destination.snapshot(name).earlier()) for name in TABLES] == [
            versions_to_keep
        ] * 4
    current_df = spark.read.parquet(destination.path("region_table"))
    assert_same_rows(
        current_df.select("std_mbd", "tob_w8910"), [("North", 10), ("South", 0)]
    )


def compute_metrics_with_sql(connection):
    key_exprs_by_table = {
        "cell_long": "row_no, std_mbd, urbanity, measure_name",
        "wave_deltas": "NULL, std_mbd, urbanity, ad",
        "contributions": "NULL, std_mbd_contri, urbanity_contri, variable_contri",
        "region_table": "NULL, std_mbd, urbanity, NULL",
    }
    metrics = {}
    for name, key_exprs in key_exprs_by_table.items():
        table = connection.sql(get_query_sql(name))
        columns = [
            column
            for column, dtype in zip(table.columns, table.types)
            if dtype == "DOUBLE"
        ]
        for row in table.select(", ".join([key_exprs, *columns])).fetchall():
            metrics |= {
                (name, *row[:4], c): value for c, value in zip(columns, row[4:])
            }
    return metrics


def test_restatement_matches_diff_of_reference_sql_runs(
    spark, awkward_dir, as_if_large
):
    connection = connect_duckdb(awkward_dir)
    before = compute_metrics_with_sql(connection)
    connection.execute(f"CREATE TABLE revised AS {get_query_sql('revision_upsert')}")
    connection.execute("CREATE OR REPLACE VIEW outlet_estimates AS FROM revised")
    after = compute_metrics_with_sql(connection)
    expected = [
        (*key, "added", None, after[key]) for key in after.keys() - before.keys()
    ]
    expected += [
        (*key, "removed", before[key], None) for key in before.keys() - after.keys()
    ]
    for key in before.keys() & after.keys():
        if before[key] != (after[key] and pytest.approx(after[key], rel=1e-9)):
            expected.append((*key, "changed", before[key], after[key]))
    assert expected
    assert_same_rows(dashboard.dashboard_restatement(spark, awkward_dir), expected)


def test_refresh_from_file_and_workbook_exports_all_tabs(spark, tmp_path, destination):
    summary_sheet = files.summary_sheet(
        ["W2_UE_all"], [["North", "Urban", "Grocery", 30, 10, 12]]
    )
    map_sheet = files.map_sheet([("W2_UE_all", "FMCG")], geo=[(7, "North")])
    (tmp_path / "book.xlsx").write_bytes(
        files.xlsx_bytes(Summary=summary_sheet, MAP=map_sheet)
    )
    records = [
        files.make_csv_record(12.5, geo, "U-1\n2") for geo in ("007", "7", "7.0", " 7")
    ]
    (tmp_path / "all.csv").write_bytes(files.csv_bytes(records))
    country_file = dashboard.CountryFile(
        str(tmp_path / "all.csv"), digits_by_value=True
    )
    workbook_path = str(tmp_path / "book.xlsx")

    export_summary = dashboard.refresh_from_file_and_workbook(
        country_file, workbook_path, destination, W3
    )

    totals = [(3, 78), (1, 6), (2, 200), (1, 24)]
    assert_same_rows(
        export_summary, [(tab, "North", *sums) for tab, sums in zip(TABLES, totals)]
    )


def test_comparisons_are_empty_without_historical_measures(
    spark, tmp_path, destination
):
    data_dir = write_example_tables(tmp_path, catalog=[])
    assert dashboard.wave_deltas(spark, data_dir, cycle=W3).isEmpty()
    assert dashboard.comparison_grid(spark, data_dir, W3).isEmpty()

    wide_df = dashboard.region_table(spark, data_dir, destination.folder, W3)
    assert_same_rows(
        wide_df.select("W1_UE_all", "W3_UE_all"), [(None, 0), (None, 20), (None, 30)]
    )
    assert "W1_UE_all" not in destination.snapshot("region_table").read().columns


def test_measure_names_support_special_characters(spark, tmp_path, destination):
    names = ["W9 (rev.) `a`", "it's 100%\\"]
    data_dir = write_tables(
        tmp_path,
        [f" {name}\t" for name in names],
        outlet_estimates=[estimate(universe=10)],
        cell_history=add_row_numbers(
            [make_cell(**{f" {name}\t": 4.0 for name in names})]
        ),
        **make_mapping_tables(catalog=[(name, "FMCG") for name in names]),
    )
    export_df = dashboard.ordered_export(
        spark, data_dir, destination.folder, Cycle("W1.1")
    )
    assert_same_rows(
        export_df.filter("tab = 'wave_deltas'").select("line_no", "item", "amount"),
        [(2, f"{names[0]} vs {names[1]}", 0), (3, f"{names[1]} vs W1.1_UE_all", -6)],
    )


def test_additional_handler_families_are_aggregated_and_compared(spark, example):
    deltas_df = dashboard.wave_deltas(
        spark, example, cycle=Cycle("W3", handlers=(FOOD,))
    )
    food_df = deltas_df.filter("ad = 'Food_W2 vs Food_W3'").select(
        "std_mbd", "absolute_difference_value"
    )
    assert_same_rows(food_df, [("0", 0), ("North", -26), ("South", -20)])

    cig_totals_df = dashboard.handler_totals(
        spark, example, [Family("CIG", "Cig_{cycle}", "cig_hand")]
    )
    assert_same_rows(
        cig_totals_df,
        [
            ("North Urban Grocery", "CIG", 1, 12),
            ("North Urban Kiosk", "CIG", 1, 8),
            ("South Rural Kiosk", "CIG", 1, 7),
        ],
    )


def test_export_fully_overwrites_previous_export(
    spark, example, sample_dir, destination
):
    dashboard.ordered_export(spark, sample_dir, destination.folder)
    dashboard.ordered_export(spark, example, destination.folder, W3)

    header, records = read_tab(destination.tab("region_table"))
    growth_index = header.index("cba_growth")
    assert [row[0] for row in records] == ["0", "North", "South"]
    assert [row[growth_index] for row in records] == ["", "0.25", ""]


def test_audit_copy_preserves_whitespace(spark, example, destination):
    summary_df = dashboard.cell_summary(spark, example, W3, audit_to=destination.folder)
    header, records = read_tab(destination.tab("cell_summary_audit"))
    assert header == summary_df.columns
    assert [row[header.index("is_chain")] for row in records] == ["Y", "", "N", " N "]


def test_large_export_preserves_order_without_sorting_by_measure(
    spark, sample_dir, tmp_path, monkeypatch, stored_plans
):
    computed_dashboard = dashboard.Dashboard.from_folder(spark, sample_dir).computed()

    def export_cell_long_bytes(folder):
        tabs = dashboard.export_dashboard(
            computed_dashboard, Destination(spark, str(tmp_path / folder))
        )
        part_files = sorted(Path(tabs["cell_long"].path).glob("part-*.csv"))
        return b"".join(path.read_bytes().partition(b"\n")[2] for path in part_files)

    expected = export_cell_long_bytes("plain")
    monkeypatch.setattr("cellwave.plans.dashboard.export._MIN_BYTES_PER_RANGE", 2**12)
    stored_plans.clear()
    assert export_cell_long_bytes("by-measure") == expected != b""
    (plan,) = (plan for plan in stored_plans if "measure_family" in plan)
    assert "rangepartitioning(row_no" in plan and "array_position" not in plan
