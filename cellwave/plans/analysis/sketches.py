"""Single-pass approximate distinct counts and quantiles with low memory use per group."""

from pyspark.sql import DataFrame, SparkSession

from cellwave.functions import is_finite, named
from cellwave.sources.tables import Tables

# With 2^15 registers a distinct count has a standard error of about 0.6%.
HLL_PRECISION = 15
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 5_000
PERCENTILES = (10, 50, 90, 99)


def count_units(estimates: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct unit counts by province and wave, with subtotals.

    Units recur across waves, so distinct counts are not additive. Subtotals are computed by merging
    the HyperLogLog sketches from the finest grain.
    """
    sketches = estimates.groupBy("governerate", "wave").agg(
        *named(n="count(*)", units=f"hll_sketch_agg(psu, {HLL_PRECISION})")
    )
    totals = sketches.cube("governerate", "wave").agg(
        *named(
            grain="array('both', 'governerate', 'wave', 'all')[int(grouping_id())]",
            n_estimates="sum(n)",
            n_psus="hll_sketch_estimate(hll_union_agg(units))",
        )
    )
    return totals.select("grain", "governerate", "wave", "n_estimates", "n_psus")


def universe_quantiles(estimates: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the unrounded estimates by outlet type and wave."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    quantiles = f"approx_percentile(universe, array({fractions}), {QUANTILE_ACCURACY})"
    groups = (
        estimates.filter(is_finite("universe"))
        .groupBy("outlettype", "wave")
        .agg(*named(n_estimates="count(*)", quantiles=quantiles))
    )
    columns = {
        f"p{percentile}": f"quantiles[{i}]" for i, percentile in enumerate(PERCENTILES)
    }
    return groups.select("outlettype", "wave", "n_estimates", *named(columns))


def approx_psu_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of distinct sampling units by province and wave."""
    return count_units(Tables(spark, data_dir).estimates)


def approx_universe_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of estimates by outlet type and wave, to detect weight drift."""
    return universe_quantiles(Tables(spark, data_dir).estimates)
