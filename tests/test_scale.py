"""Test query plan properties that determine whether jobs scale on a large cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from cellwave.operators import cells, joins
from cellwave.plans.dashboard import cell_summary
from cellwave.plans.models.small_areas import estimate_small_areas
from cellwave.plans.quality import universe_reconciliation
from cellwave.registry import QUERIES
from cellwave.sources.tables import Tables
from cellwave.workspace import materialize, release, scratch_folder
from tests.support.session import assert_scalable, get_executed_plan
from tests.support.tables import estimate, create_df, make_mapping_tables, write_tables

pytestmark = pytest.mark.usefixtures("stored_plans")


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def get_final_plan(df):
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


def find_estimate_scans(plan):
    return [
        line for line in plan.splitlines() if "FileScan" in line and "outtypenm" in line
    ]


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables_without_cartesian_products_or_row_udfs(
    spark, empty_dir, check_query
):
    def check(name):
        result_df = QUERIES[name](spark, empty_dir)
        assert_scalable(result_df)
        result_df.collect()

    check_query(check)


def test_plan_check_covers_materialized_intermediates(spark):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")), "product")


def test_completed_totals_scan_estimates_twice(spark, sample_dir, stored_plans):
    result_df = QUERIES["completed_cell_totals"](spark, sample_dir)
    plan_lines = "\n".join([*stored_plans, get_executed_plan(result_df)]).splitlines()
    assert (
        sum("FileScan" in line and "outlet_estimates" in line for line in plan_lines)
        == 2
    )


def test_large_lookup_join_distributes_skewed_district_across_partitions(
    spark, tmp_path, as_if_large, monkeypatch
):
    partition_counts = []

    def join_lookup_spy(*args, **kwargs):
        joined_df = joins.join_lookup(*args, **kwargs)
        partition_counts.append(
            joined_df.selectExpr("spark_partition_id()").distinct().count()
        )
        return joined_df

    monkeypatch.setattr(cells, "join_lookup", join_lookup_spy)
    estimates_df = create_df(
        spark, "outlet_estimates", [estimate(psu=psu) for psu in range(2000)]
    )
    inputs = Tables(spark, write_tables(tmp_path, **make_mapping_tables())).cycle_inputs
    estimate_small_areas(
        inputs._replace(estimates=materialize(estimates_df.repartition(8), "hot"))
    )
    assert partition_counts[0] > 2


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    materialized_df = materialize(spark.range(3), "numbers")
    materialized_df.write.parquet(str(tmp_path / "given"))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_dir = Path(
        materialized_df.inputFiles()[0].removeprefix("file:")
    ).parent
    release(materialized_df, external_df)
    assert not materialized_dir.exists() and external_df.count() == 3


def test_summary_scans_estimates_once_and_prunes_to_six_columns(spark, sample_dir):
    (scan,) = find_estimate_scans(get_final_plan(cell_summary(spark, sample_dir)))
    columns = re.findall(r"(\w+)#", scan.partition("]")[0])
    assert columns == [
        "psu_stratum",
        "geo_code",
        "outtypenm",
        "universe",
        "bev_hand",
        "cig_hand",
    ]


def test_estimates_are_aggregated_before_large_lookup_join(
    spark, sample_dir, as_if_large
):
    plan = get_executed_plan(QUERIES["sum_by_flags"](spark, sample_dir))
    plan_above_scan = plan.partition(find_estimate_scans(plan)[0])[0]
    assert "Broadcast" not in plan
    assert plan_above_scan.rindex("partial_sum") > plan_above_scan.rindex("Exchange")


def test_reconciliation_reuses_one_scan_for_all_totals(spark, sample_dir):
    assert (
        len(
            find_estimate_scans(
                get_final_plan(universe_reconciliation(spark, sample_dir))
            )
        )
        == 1
    )


def test_largest_movers_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(QUERIES["largest_movers"](spark, sample_dir))
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "numbers")
