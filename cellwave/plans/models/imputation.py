"""Predict one wave's estimates from the other waves.

The model is additive in log(1 + universe), with effects for the outlet type, the district, the
sampling unit, and the unit-by-type interaction. Each effect is the mean residual after the
preceding ones, shrunk towards zero for small samples. An unseen unit therefore falls back to its
district's level, and an unseen outlet type to the global mean. Fitting on the log scale targets the
median and makes the predictions robust to outliers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellwave.cycle import CURRENT_WAVES
from cellwave.functions import is_finite, named
from cellwave.operators.joins import join_lookup
from cellwave.operators.sizing import bounded_partition_size
from cellwave.operators.totals import with_overall
from cellwave.sources.tables import Tables
from cellwave.workspace import materialize, release

# Shrinkage strength at each level, as a number of pseudo-observations with zero effect.
DISTRICT_PRIOR_ROWS = 50
UNIT_PRIOR_ROWS = 2
OWN_PRIOR_ROWS = 0.4

_USABLE = f"universe >= 0 AND {is_finite('universe')}"


def predict_wave(estimates: DataFrame, wave: int) -> DataFrame:
    """Return the ``observed`` and ``predicted`` universe per unit and outlet type in ``wave``.

    The values of that wave are held out from training.
    """
    with bounded_partition_size(estimates):
        pairs = _aggregate_unit_types(estimates, wave)
        predictions = predict_pairs(pairs).filter("wanted")
        result = materialize(
            predictions.select("psu", "outlettype", "observed", "predicted"), "wave"
        )
    release(pairs)
    return result


def training_aggregates(condition: str = "true") -> dict[str, str]:
    """Build aggregates for ``district``, the valid value count ``n`` and log1p sum ``logs``."""
    is_training_row = f"{_USABLE} AND {condition}"
    return {
        "district": "min(xxhash64(geo_code))",
        "n": f"count_if({is_training_row})",
        "logs": f"sum(if({is_training_row}, log1p(universe), 0))",
    }


def predict_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``predicted`` to the materialized ``training_aggregates`` per unit and outlet type.

    Rows with a null unit or outlet type are dropped.
    """
    # Each unit has one row per outlet type here, so the window partitions are small.
    residual, n = (
        f"sum({term}) OVER (PARTITION BY psu)" for term in ("logs - n * level", "n")
    )
    interaction = f"(logs - n * unit_level) / (n + {OWN_PRIOR_ROWS}D)"
    return (
        _with_level(pairs)
        .selectExpr(
            "*", f"level + {residual} / ({n} + {UNIT_PRIOR_ROWS}) AS unit_level"
        )
        .selectExpr(
            "*",
            f"expm1(greatest(0D, least(unit_level + {interaction}, 700))) AS predicted",
        )
    )


def universe_imputation(
    spark: SparkSession, data_dir: str, waves: Sequence[int] = CURRENT_WAVES
) -> DataFrame:
    """Predict the latest wave, to impute missing values that would otherwise count as 0."""
    return predict_wave(Tables(spark, data_dir).estimates, waves[-1])


def _aggregate_unit_types(estimates: DataFrame, wave: int) -> DataFrame:
    """Compute the training aggregates per unit and outlet type, holding out ``wave``."""
    in_wave = f"wave <=> {wave:d}"
    pairs = estimates.groupBy("psu", "outlettype").agg(
        *named(
            training_aggregates(f"NOT {in_wave}"),
            wanted=f"bool_or({in_wave})",
            observed=f"avg(universe) FILTER (WHERE {_USABLE} AND {in_wave})",
        )
    )
    return materialize(pairs, "unit-types")


def _with_level(pairs: DataFrame) -> DataFrame:
    """Add ``level``, the outlet type mean plus the district effect, and drop null-key rows."""
    mean = named(mean="try_divide(sum(logs), sum(n))")
    type_levels = with_overall(
        pairs.groupBy("outlettype").agg(*mean), pairs.agg(*mean)
    ).selectExpr("outlettype", "coalesce(mean, overall.mean, 0) AS type_level")
    with_type_level = join_lookup(
        pairs, materialize(type_levels, "types"), ["outlettype"], match_nulls=True
    )
    district_effects = with_type_level.groupBy("district").agg(
        *named(
            district_effect=f"sum(logs - n * type_level) / (sum(n) + {DISTRICT_PRIOR_ROWS})"
        )
    )
    valid_pairs = with_type_level.filter("psu IS NOT NULL AND outlettype IS NOT NULL")
    joined = join_lookup(
        valid_pairs, materialize(district_effects, "districts"), ["district"]
    )
    return joined.selectExpr("*", "type_level + district_effect AS level")
