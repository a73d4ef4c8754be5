from bisect import bisect_left, bisect_right

import pytest

from cellwave.plans.analysis import approx_psu_coverage, approx_universe_quantiles
from cellwave.plans.analysis.sketches import count_units, universe_quantiles
from tests.support.compare import connect_duckdb

parametrize_datasets = pytest.mark.parametrize(
    "data", ["larger_sample_dir", "awkward_dir"]
)


@parametrize_datasets
def test_approx_psu_counts_are_close_to_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_result = connect_duckdb(data_dir).execute(
        """SELECT ['both', 'governerate', 'wave', 'all'][grouping(governerate, wave) + 1],
                  governerate, wave, count(*), count(DISTINCT psu)
           FROM outlet_estimates GROUP BY CUBE (governerate, wave)"""
    )
    exact_counts = {row[:4]: row[4] for row in exact_result.fetchall()}
    rows = approx_psu_coverage(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    assert {row[:4]: row.n_psus for row in rows} == pytest.approx(
        exact_counts, rel=0.03, abs=1
    )


@parametrize_datasets
def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_result = connect_duckdb(data_dir).execute(
        """SELECT outlettype, wave, list(universe ORDER BY universe)
           FROM outlet_estimates WHERE isfinite(universe) GROUP BY ALL"""
    )
    values_by_group = {row[:2]: row[2] for row in exact_result.fetchall()}
    rows = approx_universe_quantiles(spark, data_dir).collect()
    assert len(rows) == len(values_by_group)
    for row in rows:
        values = values_by_group[row[:2]]
        assert row.n_estimates == len(values) and list(row[3:]) == sorted(row[3:])
        tolerance = 0.001 * len(values) + 1
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * len(values)
                <= max_rank + tolerance
            )


def test_sketches_stay_accurate_on_single_large_group(spark):
    estimates_df = spark.range(1_500_000).selectExpr(
        "'Upland' AS governerate",
        "1 AS outlettype",
        "int(id % 2) AS wave",
        "id DIV 3 AS psu",
        "double(id * 7919 % 1500000) AS universe",
    )
    assert [row.n_psus for row in count_units(estimates_df).collect()] == pytest.approx(
        [500_000] * 6, rel=0.03
    )
    for row in universe_quantiles(estimates_df).collect():
        assert row[3:] == pytest.approx(
            [150_000, 750_000, 1_350_000, 1_485_000], abs=1_500
        )
