"""Test model invariants and accuracy on held-out data."""

import math
import re
from itertools import product

import numpy as np
import pandas as pd
import pytest

from cellwave.functions import named
from cellwave.layout import CELL_LABEL_COLUMNS
from cellwave.operators import sizing
from cellwave.plain_sql import get_query_sql
from cellwave.plans import models
from cellwave.plans.analysis.sampling import assess_change_significance
from cellwave.plans.models.bootstrap import bootstrap_shares
from cellwave.plans.models.handler_flags import CONTEXT_FEATURES, fit_beverage_flag
from cellwave.plans.models.imputation import (
    training_aggregates,
    predict_pairs,
    predict_wave,
)
from cellwave.plans.models.raking import rake
from cellwave.plans.models.segments import segment_regions
from cellwave.sources.tables import Tables
from tests.support.compare import assert_same_rows, connect_duckdb
from tests.support.tables import (
    MEASURE_CATALOG,
    make_cell,
    estimate,
    create_df,
    make_mapping_tables,
    add_row_numbers,
    write_tables,
)

CELL_SCHEMA = (
    "std_mbd string, urbanity string, oulet_type_name string, old double, new double"
)
pytestmark = pytest.mark.usefixtures("stored_plans")


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def select(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).df()


def reference_rake(cells_pdf, seed_col, target_col):
    raked = cells_pdf[seed_col].to_numpy()
    groups = [pd.factorize(cells_pdf[label_col])[0] for label_col in CELL_LABEL_COLUMNS]
    for group in groups * 3000:
        raked = (
            raked
            * (np.bincount(group, cells_pdf[target_col]) / np.bincount(group, raked))[
                group
            ]
        )
    return raked


def test_raking_matches_iterative_proportional_fitting(spark, data_dir, caplog):
    with caplog.at_level("INFO", logger="cellwave"):
        cells_pdf = models.rake_cells(spark, data_dir).toPandas()
    summary_pdf = select(data_dir, get_query_sql("cell_summary")).dropna(
        subset=list(CELL_LABEL_COLUMNS)
    )
    valid_pdf = summary_pdf.query("w678_ue_all > 0 and w8910_ue_all > 0")

    assert sorted(cells_pdf.row_no) == sorted(valid_pdf.row_no)
    expected = reference_rake(cells_pdf, "w678_ue_all", "w8910_ue_all")
    np.testing.assert_allclose(cells_pdf.raked, expected, rtol=1e-6)
    assert "raking met the totals" in caplog.text


def test_raking_converges_on_long_chain_with_high_cardinality_labels(spark):
    chain_rows = [
        (f"r{n // 2}", f"u{(n + 1) // 2}", "x", 1.0, 1.0 + n % 3) for n in range(21)
    ]
    rare_type_rows = [
        ("r0", "u0", f"type {n}", 1.0 + n % 7, 2.0 + n % 5) for n in range(2100)
    ]
    result = rake(
        spark.createDataFrame(chain_rows + rare_type_rows, CELL_SCHEMA), "old", "new"
    )
    cells_pdf = result.cells.toPandas()
    assert result.met
    for label_col in CELL_LABEL_COLUMNS:
        marginals = cells_pdf.groupby(label_col)[["raked", "new"]].sum()
        np.testing.assert_allclose(marginals.raked, marginals.new, rtol=1e-7)


def test_raking_without_broadcast_matches_reference(spark, as_if_large):
    labels = product("ab", "uv", "xyz")
    df = spark.createDataFrame(
        [(*c, 10.0 + n % 5, 9.0 + n) for n, c in enumerate(labels)], CELL_SCHEMA
    )
    result = rake(df, "old", "new")
    cells_pdf = result.cells.toPandas()
    assert result.met
    np.testing.assert_allclose(
        cells_pdf.raked, reference_rake(cells_pdf, "old", "new"), rtol=1e-6
    )


def test_raking_handles_sparsely_connected_cells_and_reports_non_convergence(spark):
    chain_rows = [
        (f"r{n // 2}", f"u{(n + 1) // 2}", "x", 1.0, 1.0 + n % 3) for n in range(9)
    ]
    df = spark.createDataFrame(
        [*chain_rows, ("island", "own", "y", 5.0, 1e6)], CELL_SCHEMA
    )

    result = rake(df, "old", "new")

    cells_pdf = result.cells.toPandas()
    assert result.met
    np.testing.assert_allclose(cells_pdf.raked, cells_pdf.new, rtol=1e-6)
    assert not rake(df, "old", "new", max_sweeps=2).met


def test_bootstrap_standard_errors_match_linearised_errors(spark, larger_sample_dir):
    expected_pdf = select(
        larger_sample_dir,
        f"""WITH units AS (
                SELECT outlettype, sum(amount) AS t, sum(if(bev_hand = 1, amount, 0)) AS b,
                       sum(b) OVER kind / sum(t) OVER kind AS share
                FROM ({get_query_sql("counted_estimates")}) WHERE psu IS NOT NULL
                GROUP BY outlettype, psu HAVING t > 0 WINDOW kind AS (PARTITION BY outlettype))
            SELECT outlettype, count(*) AS n, max(share) AS share,
                   sqrt(sum(pow(b - share * t, 2))) / sum(t) AS error
            FROM units GROUP BY ALL""",
    )
    actual_pdf = models.bootstrap_handler_share(spark, larger_sample_dir).toPandas()
    merged_pdf = actual_pdf.merge(
        expected_pdf.astype({"outlettype": float}), on="outlettype", how="outer"
    )

    assert list(merged_pdf.n_units) == list(merged_pdf.n)
    np.testing.assert_allclose(merged_pdf.bev_share, merged_pdf.share)
    assert list(merged_pdf.std_error.isna()) == list(merged_pdf.n < 100)
    large_sample_pdf = merged_pdf[merged_pdf.n >= 100]
    np.testing.assert_allclose(
        large_sample_pdf.std_error, large_sample_pdf.error, rtol=0.2
    )
    assert large_sample_pdf.bev_share.between(
        large_sample_pdf.share_low, large_sample_pdf.share_high
    ).all()


def test_bootstrap_is_deterministic_and_requires_minimum_sample_size(spark):
    psus = range(100)
    rows = [
        estimate(psu=n, outlettype=None, bev_hand=n % 2, universe=1 + n % 7)
        for n in psus
    ]
    rows += [estimate(psu=n, bev_hand=1) for n in [None, 0, *range(99)]]
    rows += [estimate(psu=100, universe=-3), estimate(psu=101, universe=math.nan)]
    estimates_df = create_df(spark, "outlet_estimates", rows)

    null_type_row, small_sample_row = (
        bootstrap_shares(estimates_df).orderBy("outlettype").collect()
    )

    assert small_sample_row == (1, 99, 1.0, None, None, None)
    assert null_type_row.share_low < null_type_row.share < null_type_row.share_high
    assert_same_rows(
        bootstrap_shares(estimates_df.repartition(5, "psu")),
        [null_type_row, small_sample_row],
    )


def test_flag_model_covers_all_feature_combinations_and_is_calibrated(spark, data_dir):
    expected_counts = connect_duckdb(data_dir).execute(
        """SELECT outlettype, string_split(psu_stratum, '-')[1],
                  (cig_hand = 1) IS TRUE, (food_hand = 1) IS TRUE,
                  count(*) FILTER (bev_hand IN (0, 1)) AS known, count(*) FILTER (bev_hand = 1),
                  count(*) - known
           FROM outlet_estimates GROUP BY 1, 2, 3, 4"""
    )
    model_df = models.handler_flag_model(spark, data_dir)
    assert_same_rows(model_df.drop("probability"), expected_counts.fetchall())

    model_pdf = model_df.toPandas()
    assert model_pdf.probability.between(0, 1).all()
    expected_handlers = (model_pdf.probability * model_pdf.n_known).sum()
    assert (
        abs(expected_handlers - model_pdf.n_handlers.sum())
        < 0.01 * model_pdf.n_known.sum()
    )

    def squared_error(p):
        return (
            model_pdf.n_handlers * (1 - p) ** 2
            + (model_pdf.n_known - model_pdf.n_handlers) * p**2
        ).sum()

    by_outlet_type = model_pdf.groupby("outlettype", dropna=False)
    baseline_rate = by_outlet_type.n_handlers.transform(
        "sum"
    ) / by_outlet_type.n_known.transform("sum")
    assert squared_error(model_pdf.probability) < squared_error(baseline_rate)


def test_flag_model_outperforms_outlet_type_rates_on_holdout_wave(
    spark, larger_sample_dir
):
    estimates_df = Tables(spark, larger_sample_dir).estimates.selectExpr(
        "*", "bev_hand AS truth"
    )
    masked_df = estimates_df.drop("bev_hand").selectExpr(
        "*", "if(wave = 10, NULL, truth) AS bev_hand"
    )
    features = (
        f"{expression} AS {name}" for name, expression in CONTEXT_FEATURES.items()
    )
    labelled_df = masked_df.where("truth IN (0, 1)").selectExpr(
        "outlettype", *features, "truth", "bev_hand"
    )

    scored_pdf = labelled_df.toPandas().merge(fit_beverage_flag(masked_df).toPandas())

    scored_pdf["rate"] = scored_pdf.groupby(
        "outlettype", dropna=False
    ).bev_hand.transform("mean")
    holdout_pdf = scored_pdf[scored_pdf.bev_hand.isna()]
    mse = (
        holdout_pdf[["probability", "rate"]]
        .sub(holdout_pdf.truth, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.probability < 0.995 * mse.rate


def test_imputation_outperforms_outlet_type_medians_on_holdout_wave(
    spark, larger_sample_dir
):
    medians_pdf = select(
        larger_sample_dir,
        """SELECT outlettype, median(universe) AS typical FROM outlet_estimates
           WHERE wave IS DISTINCT FROM 10 AND isfinite(universe) AND universe >= 0 GROUP BY ALL""",
    )
    scored_pdf = (
        models.universe_imputation(spark, larger_sample_dir)
        .toPandas()
        .merge(medians_pdf)
    )
    mae = (
        scored_pdf[["predicted", "typical"]]
        .sub(scored_pdf.observed, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted < 0.8 * mae.typical


def test_imputation_covers_all_pairs_without_target_leakage(spark, awkward_dir):
    unseen_rows = [estimate(psu=999, outlettype=99, geo_code="?", wave=10)]
    estimates_df = Tables(spark, awkward_dir).estimates.union(
        create_df(spark, "outlet_estimates", unseen_rows)
    )
    observed = connect_duckdb(awkward_dir).execute(
        """SELECT psu, outlettype, avg(universe) FILTER (isfinite(universe) AND universe >= 0)
           FROM outlet_estimates WHERE wave = 10 AND psu + outlettype IS NOT NULL GROUP BY ALL"""
    )
    result_df = predict_wave(estimates_df, 10)

    assert_same_rows(result_df.drop("predicted"), [*observed.fetchall(), (999, 99, 10)])
    assert all(0 <= row.predicted < math.inf for row in result_df.collect())
    perturbed_df = estimates_df.withColumnRenamed("universe", "true_value").selectExpr(
        "*", "if(wave = 10, 1e6, true_value) AS universe"
    )
    assert_same_rows(
        predict_wave(perturbed_df, 10).drop("observed"), result_df.drop("observed")
    )


@pytest.mark.parametrize(
    "query", [models.universe_imputation, models.completed_cell_totals]
)
def test_imputation_partition_count_scales_with_input_size(
    spark, sample_dir, monkeypatch, request, query
):
    expected = query(spark, sample_dir).collect()
    plans = request.getfixturevalue("stored_plans")
    n_bytes = sizing.estimated_bytes(Tables(spark, sample_dir).estimates)
    monkeypatch.setattr(sizing, "MAX_BYTES_PER_TASK", n_bytes // 13 + 1)
    plans.clear()
    assert_same_rows(query(spark, sample_dir), expected)
    assert set(re.findall(r"hashpartitioning\(psu.*?, (\d+)\)", "".join(plans))) == {
        "13"
    }
    assert any("Window" in plan for plan in plans)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_completed_totals_apply_both_models_per_row(spark, awkward_dir):
    connection = connect_duckdb(awkward_dir)
    connection.register(
        "flags", models.handler_flag_model(spark, awkward_dir).toArrow()
    )
    by_pair = Tables(spark, awkward_dir).estimates.groupBy("psu", "outlettype")
    connection.register(
        "sizes", predict_pairs(by_pair.agg(*named(training_aggregates()))).toArrow()
    )
    expected = connection.execute(f"""SELECT cellname, count(*), count(predicted),
                   count(*) FILTER (isfinite(universe) IS NOT TRUE) - count(predicted),
                   count(probability), sum(amount),
                   sum(coalesce(predicted, amount)), sum(if(bev_hand = 1, amount, 0)),
                   sum(coalesce(predicted, amount) * coalesce(probability, bev_hand))
            FROM ({get_query_sql("labelled_estimates")}) e
            LEFT JOIN sizes s ON s.psu = e.psu AND s.outlettype = e.outlettype
                 AND isfinite(universe) IS NOT TRUE
            LEFT JOIN flags f ON f.outlettype IS NOT DISTINCT FROM e.outlettype
                 AND f.urbanity_code IS NOT DISTINCT FROM string_split(psu_stratum, '-')[1]
                 AND sells_tobacco = ((cig_hand = 1) IS TRUE)
                 AND sells_food = ((food_hand = 1) IS TRUE) AND (bev_hand IN (0, 1)) IS NOT TRUE
            WHERE cellname IS NOT NULL GROUP BY cellname""")
    assert_same_rows(
        models.completed_cell_totals(spark, awkward_dir), expected.fetchall()
    )


def test_missing_values_are_imputed_in_every_wave(spark, tmp_path):
    observed_rows = [
        estimate(psu=psu, wave=wave, universe=9) for psu in (1, 2) for wave in (8, 10)
    ]
    incomplete_rows = [
        estimate(wave=8, universe=None),
        estimate(psu=3, wave=9, universe=math.nan),
    ]
    rows = [*observed_rows, *incomplete_rows, estimate(psu=None, universe=None)]
    input_dir = write_tables(tmp_path, outlet_estimates=rows, **make_mapping_tables())
    expected = [("North Urban Grocery", 7, 2, 1, 0, 36, 54, 0, 0)]
    assert_same_rows(models.completed_cell_totals(spark, input_dir), expected)


def test_forecast_surprises_flags_injected_trend_breaks_but_not_sampling_noise(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    measure_cols = [name for name, family in MEASURE_CATALOG if family == "FMCG"]
    break_factors = {f"R{n}": 3 if n % 2 else 0.15 for n in range(20)}
    regions = [f"R{n}" for n in range(500)]
    history = []
    estimates = []
    for region in regions:
        trend = rng.uniform(2000, 9000) * (1 + rng.normal(0, 0.03) * np.arange(6))
        history.append(
            make_cell(
                region, **dict(zip(measure_cols, trend * rng.lognormal(0, 0.05, 6)))
            )
        )
        mean_psu_count = 100 if region in break_factors else rng.choice([2, 5, 30])
        for psu, noise in enumerate(rng.gamma(4, 1 / 4, rng.poisson(mean_psu_count))):
            universe = trend[-1] * break_factors.get(region, 1) * noise / mean_psu_count
            estimates.append(estimate(psu=psu, geo_code=region, universe=universe))
    tables = {"outlet_estimates": estimates, "cell_history": add_row_numbers(history)}
    input_dir = write_tables(
        tmp_path, **tables, **make_mapping_tables(geo=zip(regions, regions))
    )

    rows = models.forecast_surprises(spark, input_dir).collect()

    findings = {row.cellname.split()[0]: row.finding for row in rows}
    for region, factor in break_factors.items():
        assert findings.pop(region) == ("above_trend" if factor > 1 else "below_trend")
    unsampled_regions = set(regions) - {row["geo_code"] for row in estimates}
    assert {findings.pop(region) for region in unsampled_regions} == {"no_estimates"}
    assert len(findings) <= 0.05 * len(regions)


def test_injected_changes_are_significant_with_expected_false_positive_rate(spark):
    rng, rows = np.random.default_rng(4), []
    for psu in range(600 * 25):
        district, baseline = psu % 600, rng.lognormal(5, 0.5)
        for wave, growth in ((8, 1), (9, 1.5 if district < 40 else 1)):
            universe = baseline * growth * rng.lognormal(0, 0.15)
            rows.append(
                estimate(psu=psu, geo_code=str(district), wave=wave, universe=universe)
            )
    results = assess_change_significance(
        create_df(spark, "outlet_estimates", rows), (8, 9)
    ).collect()
    significant_districts = [int(row.geo_code) for row in results if row.is_clear]
    assert sum(district < 40 for district in significant_districts) == 40
    assert (
        0.02 < sum(district >= 40 for district in significant_districts) / 560 < 0.075
    )


def test_segmentation_handles_high_cardinality_outlet_types(spark):
    history_df = spark.range(25_000).selectExpr(
        "string(id % 50) AS std_mbd",
        "stack(2, 'rare ' || id, 1D, 'main ' || id % 5, 9D) AS (oulet_type_name, total)",
    )
    rows = segment_regions(history_df, "total").collect()
    assert len({(int(row.std_mbd) % 5, row.segment_no) for row in rows}) == 5
    assert len({row.segment_no for row in rows}) == 5
    expected = math.sqrt(500 * 0.9**2 + 4500 * 0.1**2) / 5000
    assert [row.distance for row in rows] == pytest.approx([expected] * 50)


def test_regions_are_assigned_to_nearest_centroid(spark, data_dir):
    outlet_mix_pdf = select(
        data_dir,
        """SELECT std_mbd, oulet_type_name, sum(w678_ue_all) AS amount FROM cell_history
           WHERE isfinite(w678_ue_all) AND w678_ue_all > 0 GROUP BY ALL""",
    ).pivot_table("amount", "std_mbd", "oulet_type_name", fill_value=0)
    regions_pdf = (
        models.region_segments(spark, data_dir)
        .toPandas()
        .set_index("std_mbd")
        .sort_index()
    )

    profiles = outlet_mix_pdf.div(outlet_mix_pdf.sum(axis=1), axis=0)
    centroids = profiles.groupby(regions_pdf.segment_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(regions_pdf.index) == list(outlet_mix_pdf.index)
    assert list(centroids.index) == list(range(min(5, len(profiles.drop_duplicates()))))
    np.testing.assert_allclose(regions_pdf.universe, outlet_mix_pdf.sum(axis=1))
    np.testing.assert_allclose(regions_pdf.distance, distances.min(axis=1), atol=1e-9)


def test_segments_do_not_depend_on_partitioning(spark, larger_sample_dir):
    history_df = Tables(spark, larger_sample_dir).history
    assert_same_rows(
        segment_regions(history_df.repartition(7, "std_mbd"), "w678_ue_all"),
        segment_regions(history_df, "w678_ue_all"),
    )


@pytest.mark.parametrize("n_profiles", [1, 3, 5])
def test_segmentation_assigns_one_segment_per_distinct_profile(spark, n_profiles):
    profile_ids = [0] * 30 + list(range(n_profiles))
    history = [
        make_cell(f"{profile_id}/{n}", outlet=outlet, w678_ue_all=(n + 1.0) * weight)
        for n, profile_id in enumerate(profile_ids)
        for outlet, weight in (("Grocery", 1), ("Kiosk", profile_id))
    ]
    rows = segment_regions(
        create_df(spark, "cell_history", add_row_numbers(history)), "w678_ue_all"
    ).collect()
    assert len({row.segment_no for row in rows}) == n_profiles
    assert len({(row.std_mbd[0], row.segment_no) for row in rows}) == n_profiles


def test_small_area_estimates_outperform_direct_and_synthetic_estimates(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    region_effects = {f"R{n}": rng.lognormal(0, 0.1) for n in range(40)}
    outlet_effects = {f"T{n}": rng.lognormal(0.05, 0.1) for n in range(15)}
    history, estimates, ground_truth = [], [], {}
    for region, outlet in product(region_effects, outlet_effects):
        previous_total = rng.uniform(2000, 9000)
        n_units = rng.choice([1, 2, 3, 30])
        history.append(make_cell(region, "Urban", outlet, w678_ue_all=previous_total))
        total = (
            previous_total
            * region_effects[region]
            * outlet_effects[outlet]
            * rng.lognormal(0, 0.1)
        )
        ground_truth[history[-1]["std_cell"]] = total
        for psu, noise in enumerate(rng.gamma(4, 1 / 4, n_units)):
            universe = total / n_units * noise
            estimates.append(
                estimate(psu=psu, geo_code=region, outtypenm=outlet, universe=universe)
            )
    mapping_tables = make_mapping_tables(
        geo=zip(region_effects, region_effects),
        outlet=zip(outlet_effects, outlet_effects),
    )
    input_dir = write_tables(
        tmp_path,
        outlet_estimates=estimates,
        cell_history=add_row_numbers(history),
        **mapping_tables,
    )

    cells_pdf = models.small_area_estimates(spark, input_dir).toPandas()

    true_totals = cells_pdf.cellname.map(ground_truth)
    relative_mse = (
        cells_pdf[["estimate", "direct", "synthetic"]]
        .div(true_totals, axis=0)
        .sub(1)
        .pow(2)
        .mean()
    )
    assert (
        relative_mse.estimate < 0.2 * relative_mse.direct
        and relative_mse.estimate < relative_mse.synthetic
    )
    assert (
        0.9
        < true_totals.between(cells_pdf.estimate_low, cells_pdf.estimate_high).mean()
        < 0.995
    )


def test_small_area_estimates_resist_history_outliers_and_follow_large_samples(
    spark, tmp_path
):
    def make_history_row(region, outlet, latest_total):
        return make_cell(
            region,
            "Urban",
            outlet,
            w234_ue_all=100,
            w456_ue_all=100,
            w678_ue_all=latest_total,
        )

    history = [
        make_history_row("North", "Grocery", 100),
        make_history_row("South", "Grocery", 1000),
    ]
    history += [
        make_history_row("North", "Kiosk", 100),
        make_history_row("South", "Kiosk", 100),
    ]
    estimates = [estimate(geo_code="G2", universe=100), estimate(universe=None)]
    for psu, (geo_code, universe) in product(range(200), [("G1", 1), ("G2", 20)]):
        estimates.append(
            estimate(
                psu=psu, geo_code=geo_code, outtypenm="KI", universe=universe + psu % 2
            )
        )
    input_dir = write_tables(
        tmp_path,
        outlet_estimates=estimates,
        cell_history=add_row_numbers(history),
        **make_mapping_tables(),
    )

    unmeasured_cell, outlier_cell, _, high_growth_cell = sorted(
        models.small_area_estimates(spark, input_dir).collect()
    )

    assert (unmeasured_cell.basis, unmeasured_cell.direct) == (
        "history",
        0,
    ) and unmeasured_cell.estimate > 0
    assert outlier_cell.synthetic < 300
    assert high_growth_cell.estimate == pytest.approx(high_growth_cell.direct, rel=0.06)


def test_every_named_cell_has_small_area_estimate_unless_basis_is_none(spark, data_dir):
    cells_df = models.small_area_estimates(spark, data_dir)
    summary_totals = connect_duckdb(data_dir).execute(
        f"SELECT row_no, w8910_ue_all FROM ({get_query_sql('cell_summary')}) WHERE cellname IS NOT NULL"
    )
    assert_same_rows(cells_df.select("row_no", "direct"), summary_totals.fetchall())
    for row in cells_df.collect():
        if row.basis == "none":
            assert row.estimate is None and row.n_units == 0
        else:
            assert 0 <= row.estimate_low <= row.estimate <= row.estimate_high < math.inf
            assert row.std_error > 0
