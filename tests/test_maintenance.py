from pathlib import Path

import pytest

from cellwave.plans import maintenance
from cellwave.plans.dashboard import handler_totals
from cellwave.plans.maintenance.revisions import RevisedEstimates, RevisedTotals
from cellwave.sinks.tables import KeyedTable
from cellwave.sources.tables import Tables
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.session import get_executed_plan
from tests.support.tables import (
    make_cell,
    estimate,
    create_df,
    make_mapping_tables,
    add_row_numbers,
    make_revision,
    write_tables,
)


def write_country_tables(folder, *estimates):
    history = add_row_numbers([make_cell(w678_ue_all=-1.0, bev_w678=float("nan"))])
    return write_tables(
        folder,
        outlet_estimates=estimates,
        cell_history=history,
        **make_mapping_tables(),
    )


def test_roll_forward_overwrites_current_cycle_and_preserves_history(
    spark, tmp_path, destination
):
    first_dir = write_country_tables(
        tmp_path / "a", estimate(universe=3, bev_hand=1), estimate(universe=4, wave=10)
    )
    maintenance.history_roll_forward(spark, first_dir, destination.folder)
    history_dir, provisional_dir, _ = sorted(
        Path(destination.path("long_history")).iterdir()
    )
    original_mtimes = {path: path.stat().st_mtime_ns for path in history_dir.iterdir()}
    assert (
        spark.read.parquet(str(provisional_dir)).agg({"universe": "max"}).first()[0]
        == 3
    )

    second_dir = write_country_tables(tmp_path / "b", estimate(universe=9))
    for _ in range(2):
        stored_df = maintenance.history_roll_forward(
            spark, second_dir, destination.folder
        )
        measures_df = stored_df.select("measure_name", "universe")
        assert_same_rows(measures_df, [("w678_ue_all", -1), ("w8910_ue_all", 9)])
    assert {
        path: path.stat().st_mtime_ns for path in history_dir.iterdir()
    } == original_mtimes


def test_backfill_overwrites_only_selected_waves(spark, tmp_path, destination):
    first_dir = write_country_tables(
        tmp_path / "a", *(estimate(universe=1, wave=w) for w in (8, 9, 10, None))
    )
    second_dir = write_country_tables(
        tmp_path / "b", *(estimate(universe=2, wave=w) for w in (8, 9, None))
    )
    maintenance.wave_backfill(spark, first_dir, destination.folder)
    stored_df = maintenance.wave_backfill(
        spark, second_dir, destination.folder, only=[9, 10, None]
    )
    assert_same_rows(stored_df.select("wave", "ue_all"), [(8, 1), (9, 2), (None, 2)])
    assert "Exchange" not in get_executed_plan(stored_df)
    assert "PartitionFilters: [NOT (wave" in get_executed_plan(stored_df).replace(
        "isnotnull", "NOT "
    )


def test_revision_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, destination
):
    tables = Tables(spark, awkward_dir)
    revisions_df = tables.read("estimate_revisions")
    revised_estimates = RevisedEstimates(destination)
    revised_estimates.start(tables.estimates)
    for day in (3, 1, 2, 1):
        revised_estimates.merge(revisions_df.filter(f"day(revised_at) = {day}"))
    incremental_rows = (
        revised_estimates.read()
        .select("psu", "wave", "outlettype", "revision_id")
        .collect()
    )

    result_df = maintenance.revision_upsert(spark, awkward_dir, destination.folder)

    assert_matches_sql(result_df, "revision_upsert", awkward_dir)
    assert_same_rows(
        result_df.select("psu", "wave", "outlettype", "revision_id"), incremental_rows
    )
    null_key_df = (
        revisions_df.filter("psu + wave + outlettype IS NULL")
        .select("revision_id")
        .distinct()
    )
    assert_same_rows(
        revised_estimates.keyless.read().select("revision_id"), null_key_df
    )


def test_refreshed_totals_match_full_recomputation(
    spark, awkward_dir, tmp_path, destination
):
    maintenance.revision_refresh(spark, awkward_dir, destination.folder)
    assert maintenance.revision_refresh(
        spark, awkward_dir, destination.folder
    ).isEmpty()

    maintenance.revision_upsert(spark, awkward_dir, destination.folder)
    RevisedEstimates(destination).read().write.parquet(
        str(tmp_path / "outlet_estimates.parquet")
    )
    for name in ("geo_map.parquet", "map_sheet.parquet"):
        (tmp_path / name).symlink_to(Path(awkward_dir) / name)
    recomputed_df = handler_totals(spark, str(tmp_path)).filter(
        "measure_family = 'FMCG'"
    )
    totals = RevisedTotals(destination, *Tables(spark, awkward_dir).coded_estimates)
    assert_same_rows(totals.read(), recomputed_df.drop("measure_family"))


def test_newer_revision_supersedes_older_revision_in_totals(
    spark, tmp_path, destination
):
    tables = Tables(
        spark, write_country_tables(tmp_path / "data", estimate(universe=10))
    )
    totals = RevisedTotals(destination, *tables.coded_estimates)
    totals.start()
    older_revision = make_revision(1, day=1, geo_code="G2", universe=7)
    newer_revision = make_revision(2, day=2, universe=8)

    assert_same_rows(
        totals.refresh(create_df(spark, "estimate_revisions", [older_revision])),
        [("North Urban Grocery", 10, 0), ("South Urban Grocery", 0, 7)],
    )
    assert_same_rows(
        totals.refresh(
            create_df(spark, "estimate_revisions", [older_revision, newer_revision])
        ),
        [("North Urban Grocery", 0, 8), ("South Urban Grocery", 7, 0)],
    )
    assert_same_rows(totals.read(), [("North Urban Grocery", 1, 8)])


def test_new_estimates_are_ingested_and_revisions_reapplied(
    spark, tmp_path, destination
):
    revisions = [make_revision(1, day=1, universe=5)]
    for psu_ids in ([1], [1, 2]):
        estimates = [estimate(psu=psu) for psu in psu_ids]
        tables = make_mapping_tables() | {
            "outlet_estimates": estimates,
            "estimate_revisions": revisions,
        }
        data_dir = write_tables(tmp_path, **tables)
        stored_df = maintenance.revision_upsert(spark, data_dir, destination.folder)
        changes_df = maintenance.revision_refresh(spark, data_dir, destination.folder)
    assert_same_rows(stored_df.select("psu", "universe"), [(1, 5), (2, 10)])
    assert_same_rows(changes_df, [("North Urban Grocery", 20, 15)])
    totals = RevisedTotals(destination, *Tables(spark, data_dir).coded_estimates)
    assert_same_rows(totals.read(), [("North Urban Grocery", 2, 15)])


def test_interrupted_upsert_recovers_on_retry(
    spark, awkward_dir, destination, monkeypatch
):
    def fail_upsert(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        maintenance.revision_upsert(spark, awkward_dir, destination.folder)
    result_df = maintenance.revision_upsert(spark, awkward_dir, destination.folder)
    assert_matches_sql(result_df, "revision_upsert", awkward_dir)
