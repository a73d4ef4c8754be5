"""Cell totals with model-based imputation of missing values and missing beverage flags."""

from pyspark.sql import DataFrame, SparkSession

from cellwave.functions import AMOUNT, finite, named
from cellwave.layout import GIVEN_URBANITY
from cellwave.operators.cells import LOOKUP_KEY_EXPRS, sum_by_cell
from cellwave.operators.joins import join_lookup
from cellwave.operators.reshape import union_by_name
from cellwave.operators.sizing import bounded_partition_size
from cellwave.plans.models.handler_flags import (
    FLAG_COUNTS,
    CONTEXT_FEATURES,
    fit_from_counts,
)
from cellwave.plans.models.imputation import training_aggregates, predict_pairs
from cellwave.sources.tables import Tables
from cellwave.workspace import materialize

_IS_VALUE_MISSING = f"{finite('universe')} IS NULL"
_IS_FLAG_MISSING = "(bev_hand IN (0, 1)) IS NOT TRUE"


def compute_imputed_totals(estimates: DataFrame, lookups: DataFrame) -> DataFrame:
    """Compute each cell's outlet and beverage handler totals, as published and after imputation.

    A missing universe in any wave is predicted from all known values. It counts towards
    ``n_unfilled_values`` only if the estimate has no sampling unit or no outlet type. An estimate
    whose beverage flag is neither 0 nor 1 is weighted by the probability that the flag is 1.

    The estimates are scanned twice: once to train both models, and once to aggregate by the keys
    needed to apply them.
    """
    pair_keys = ["psu", "outlettype"]
    features = ["outlettype", *CONTEXT_FEATURES]
    featurized = estimates.select("*", *named(CONTEXT_FEATURES))
    grouped = featurized.groupingSets([pair_keys, features], "psu", *features)
    stats = grouped.agg(
        *named(training_aggregates() | FLAG_COUNTS, is_pair="grouping(psu) = 0")
    )
    with bounded_partition_size(estimates):
        stats = materialize(stats, "evidence")
        predictions = predict_pairs(
            stats.filter("is_pair").select(*pair_keys, *training_aggregates())
        )
    flag_probs = fit_from_counts(
        stats.filter("NOT is_pair").select(*features, *FLAG_COUNTS)
    )

    group_exprs = {
        GIVEN_URBANITY: LOOKUP_KEY_EXPRS["urbanity"],
        "psu": f"if({_IS_VALUE_MISSING}, psu, NULL)",
        "lacks_value": _IS_VALUE_MISSING,
        "flag": f"if({_IS_FLAG_MISSING}, NULL, bev_hand)",
    }
    sums = featurized.groupBy("geo_code", "outtypenm", *features, *named(group_exprs))
    with bounded_partition_size(estimates):
        sums = materialize(
            sums.agg(*named(n="count(*)", amount=f"sum({AMOUNT})")), "sums"
        )
        imputed = join_lookup(
            sums.filter("lacks_value"),
            predictions.select(*pair_keys, "predicted"),
            pair_keys,
        )
        imputed = materialize(imputed, "gaps")
    flag_probs = materialize(flag_probs.select(*features, "probability"), "chances")
    sums = union_by_name(sums.filter("NOT lacks_value"), imputed)
    imputed_amount = "coalesce(n * predicted, amount)"
    measures = {
        "n_estimates": "n",
        "n_filled_values": "nvl2(predicted, n, 0)",
        "n_unfilled_values": "if(lacks_value AND predicted IS NULL, n, 0)",
        "n_filled_flags": "nvl2(flag, 0, n)",
        "universe": "amount",
        "completed_universe": imputed_amount,
        "bev_universe": "if(flag = 1, amount, 0)",
        "completed_bev_universe": f"{imputed_amount} * coalesce(flag, probability)",
    }
    return sum_by_cell(
        join_lookup(sums, flag_probs, features, match_nulls=True), lookups, measures
    )


def completed_cell_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cell's undercount from treating missing values and missing flags as 0."""
    return compute_imputed_totals(*Tables(spark, data_dir).coded_estimates)
