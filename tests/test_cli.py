import re
from pathlib import Path

import pytest

from cellwave import cli
from cellwave.layout import ESTIMATE_HEADERS
from cellwave.plain_sql import get_query_sql
from cellwave.plans.markets import read_market_table
from tests.support import files
from tests.support.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.support.tables import (
    make_cell,
    estimate,
    make_mapping_tables,
    add_row_numbers,
    make_revision,
    write_tables,
)


@pytest.fixture
def cellwave(spark, destination, monkeypatch):
    """Return a CLI runner that uses the test Spark session and writes to ``destination``."""
    monkeypatch.setattr(cli, "open_session", lambda *_: spark)
    return lambda *args: cli.main([*map(str, args), "--out", destination.folder])


@pytest.fixture
def raw(tmp_path):
    """Write one market's CSV file and workbook, with a custom sheet name and column header."""
    header, row = files.summary_sheet(
        ["W9_UE_all "], [["North", "Urban", "Grocery", 30, 10, 12]]
    )
    header[header.index("Client_reported")] = "Own_reported"
    sheets = {
        "History (all)": [header, row],
        "MAP": files.map_sheet([("W9_UE_all", "FMCG")], geo=[(101, "North")]),
    }
    records = [
        [*files.make_csv_record(universe, geo=101), 1]
        for universe in (10.5, 13.5, "NA")
    ]
    csv_path = tmp_path / "market_1.csv"
    workbook_path = tmp_path / "market_1.xlsx"
    csv_path.write_bytes(files.csv_bytes(records, [*ESTIMATE_HEADERS, "FOOD_HAND"]))
    workbook_path.write_bytes(files.xlsx_bytes(**sheets))
    return csv_path, workbook_path


CUSTOM_NAME_ARGS = (
    "--summary-sheet",
    "History (all)",
    "--alias",
    "Own_reported=Client_reported",
)
DELTA = (
    "North",
    "Urban",
    "W9_UE_all vs W10_UE_all",
    "FMCG",
    "% W9_UE_all vs W10_UE_all",
    "FMCG",
)


def test_refresh_from_csv_and_workbook(cellwave, raw, destination):
    input_args = (
        "--csv",
        raw[0],
        "--workbook",
        raw[1],
        *CUSTOM_NAME_ARGS,
        "--handlers",
        "BEV",
        "FOOD",
    )
    assert (
        cellwave("refresh", "--cycle", "W10", *input_args, "--format", "csv", "--audit")
        == 0
    )
    assert_same_rows(destination.tab("wave_deltas").read(), [(*DELTA, "6.0", "25.0")])
    assert destination.tab("cell_summary_audit").read().first().Food_W10 == "24.0"
    expected_headers = {
        "cell_long": "CELLNAME,STD_MBD,Urbanity,Oulet_Type_Name,CHAIN,Columns,Universe,Index",
        "wave_deltas": "STD_MBD,Urbanity,AD,AD_index,RD,RD_index,"
        "Absolute Difference value,Relative Difference value",
        "contributions": "STD_MBD_contri,Urbanity_contri,variable_contri,value_contri",
        "region_table": "STD_MBD,Urbanity,W9_UE_all,W10_UE_all,Bev_W10,Food_W10,CBA_PREV_COUNTS,"
        "CBA_CURR_YR,% CBA Growth,W9_UE_all vs W10_UE_all,% W9_UE_all vs W10_UE_all,"
        "W9_UE_all_UniContri,W10_UE_all_UniContri",
    }
    assert {
        name: ",".join(destination.tab(name).read().columns)
        for name in expected_headers
    } == expected_headers


def test_refresh_from_stored_tables(cellwave, sample_dir, destination, capsys):
    assert (
        cellwave("refresh", "--cycle", "w8910", "--data", sample_dir, "--strict") == 0
    )
    assert_matches_sql(
        destination.snapshot("contributions").read(), "contributions", sample_dir
    )
    assert "region_table" in capsys.readouterr().out


def test_refresh_from_online_sheets(cellwave, sample_dir, destination):
    assert (
        cellwave("refresh", "--cycle", "w8910", "--data", sample_dir, "--online-sheets")
        == 0
    )
    expected = (
        connect_duckdb(sample_dir)
        .sql(get_query_sql("sheet_cell_summary"))
        .sum("w8910_ue_all")
    )
    published_df = (
        destination.snapshot("region_table").read().selectExpr("sum(w8910_ue_all)")
    )
    assert_same_rows(published_df, expected.fetchall())


def test_refresh_from_revised_estimates(cellwave, tmp_path, destination):
    data_dir = write_tables(
        tmp_path / "data",
        outlet_estimates=[estimate(psu=psu, universe=psu) for psu in (1, 20, 300)],
        estimate_revisions=[
            make_revision(1, 1, universe=5),
            make_revision(2, 1, psu=20, withdrawn=True),
        ],
        cell_history=add_row_numbers([make_cell()]),
        **make_mapping_tables(),
    )
    input_override = f"outlet_estimates={destination.path('revised_estimates')}"
    assert cellwave("run", "revision_upsert", "--data", data_dir) == 0
    assert (
        cellwave(
            "refresh", "--cycle", "w8910", "--data", data_dir, "--input", input_override
        )
        == 0
    )
    assert destination.snapshot("region_table").read().first().w8910_ue_all == 305


def test_markets_from_folders(cellwave, raw, destination):
    input_args = (
        "--files",
        raw[0].parent,
        "--workbooks",
        raw[1].parent,
        *CUSTOM_NAME_ARGS,
    )
    assert cellwave("markets", "--cycle", "W10", *input_args, "--handlers", "FOOD") == 0
    assert_same_rows(
        read_market_table(destination, "wave_deltas", 1), [(*DELTA, 6, 25)]
    )
    assert read_market_table(destination, "region_table", 1).first().Food_W10 == 24


def test_online_sheets_support_extra_handler_flags(cellwave, tmp_path, destination):
    grid = [
        [*ESTIMATE_HEADERS, "FOOD_HAND"],
        *([*files.make_csv_record(n), n % 2] for n in (3, 4)),
    ]
    rows = [
        {"sheet_id": 1, "row_no": row_no, "cells": [*map(str, cells)]}
        for row_no, cells in enumerate(grid, 1)
    ]
    data_dir = write_tables(
        tmp_path,
        sheet_rows=rows,
        cell_history=add_row_numbers([make_cell()]),
        **make_mapping_tables(),
    )
    input_args = ("--data", data_dir, "--online-sheets", "--handlers", "FOOD")
    assert cellwave("refresh", "--cycle", "w8910", *input_args) == 0
    assert destination.snapshot("region_table").read().first().food_w8910 == 3


def test_csv_supports_urbanity_column_and_zero_padded_codes(cellwave, raw, destination):
    header = [name.replace("PSU_STRATUM", "Area") for name in ESTIMATE_HEADERS]
    records = [
        files.make_csv_record(universe, "00101", area)
        for universe, area in ((24, "U"), (5, "U-1"))
    ]
    raw[0].write_bytes(files.csv_bytes(records, header))
    command = (
        "refresh",
        "--cycle",
        "W10",
        "--csv",
        raw[0],
        "--workbook",
        raw[1],
        *CUSTOM_NAME_ARGS,
    )
    assert cellwave(*command) == 2 and not Path(destination.folder).exists()
    for extra_args, expected_total in (((), 0), (("--digits-by-value",), 24)):
        assert cellwave(*command, "--urbanity-header", "Area", *extra_args) == 0
        assert (
            destination.snapshot("region_table").read().first().W10_UE_all
            == expected_total
        )


def test_run_writes_query_result(cellwave, sample_dir, destination):
    assert cellwave("run", "unmapped_codes", "--data", sample_dir) == 0
    assert_matches_sql(
        destination.snapshot("unmapped_codes").read(), "unmapped_codes", sample_dir
    )


def test_run_forwards_options_to_query(cellwave, sample_dir, destination):
    assert (
        cellwave("run", "wave_backfill", "--data", sample_dir, "--only", 9, "null") == 0
    )
    waves_df = (
        destination.keyed("wave_totals", ["wave"]).read().select("wave").distinct()
    )
    assert_same_rows(waves_df, [(9,), (None,)])


def test_compacted_table_is_readable_as_plain_parquet(
    spark, cellwave, sample_dir, destination, capsys
):
    cellwave("run", "wave_backfill", "--data", sample_dir)
    cellwave("run", "wave_backfill", "--data", sample_dir, "--only", 9)
    assert cli.main(["table", destination.path("wave_totals"), "--compact"]) == 0

    (current_dir,) = re.findall("^current (.+)$", capsys.readouterr().out, re.MULTILINE)
    compacted_df = spark.read.parquet(current_dir).select(
        "cellname", "wave", "ue_all", "bev", "tob"
    )
    assert_matches_sql(compacted_df, "wave_backfill", sample_dir)


def test_errors_print_message_and_return_exit_code_2(cellwave, raw, sample_dir, capsys):
    refresh_args = ("refresh", "--cycle", "W10", "--csv", raw[0])
    commands_by_error = {
        "no query 'nothing'": ("run", "nothing", "--data", sample_dir),
        "does not take --waves": (
            "run",
            "scan_csv",
            "--data",
            sample_dir,
            "--waves",
            1,
        ),
        "give either": refresh_args,
        "not a readable workbook": (*refresh_args, "--workbook", raw[0]),
        "has no sheet 'Summary'": (*refresh_args, "--workbook", raw[1]),
        "required columns: Client_reported": (
            *refresh_args,
            "--workbook",
            raw[1],
            *CUSTOM_NAME_ARGS[:2],
        ),
    }
    for message, command in commands_by_error.items():
        assert cellwave(*command) == 2
        assert message in capsys.readouterr().err


def test_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(cli.QUERIES)
