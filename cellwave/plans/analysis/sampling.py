"""Sampling errors, significance tests and back-check sample selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellwave.cycle import CURRENT_WAVES
from cellwave.functions import AMOUNT, named, percent_of
from cellwave.operators.running import running_sums
from cellwave.plans.analysis.change import pair_unit_totals
from cellwave.sources.tables import Tables


def compute_district_errors(estimates: DataFrame) -> DataFrame:
    """Compute each district's universe and standard error under stratified cluster sampling.

    A stratum with a single unit contributes no variance, so a nonzero ``n_single_strata`` indicates
    that the standard error is underestimated.
    """
    stratum_keys = ["geo_code", "psu_stratum"]
    units = (
        estimates.filter("psu IS NOT NULL")
        .groupBy(*stratum_keys, "psu")
        .agg(*named(total=f"sum({AMOUNT})"))
    )
    strata = units.groupBy(*stratum_keys).agg(
        *named(
            n="count(*)",
            total="sum(total)",
            variance="coalesce(count(*) * var_samp(total), 0)",
        )
    )
    districts = strata.groupBy("geo_code").agg(
        *named(
            n_strata="count(*)",
            n_single_strata="count_if(n = 1)",
            n_units="sum(n)",
            universe="sum(total)",
            std_error="sqrt(sum(variance))",
        )
    )
    relative_error = f"if(universe > 0, {percent_of('std_error', 'universe')}, NULL)"
    return districts.select("*", *named(error_pct=relative_error))


def assess_change_significance(
    estimates: DataFrame, waves: Sequence[int] = CURRENT_WAVES
) -> DataFrame:
    """Test the change in retained units for significance, by district and pair of ``waves``.

    The change is the later total minus the earlier. Its standard error is computed from paired
    differences, which cancels out constant unit-level effects. A change is significant
    (``is_clear``) if it is based on at least ten units and exceeds two standard errors.
    """
    retained = pair_unit_totals(estimates, waves).filter("earlier + later IS NOT NULL")
    districts = retained.groupBy("geo_code", "from_wave").agg(
        *named(
            n_kept="count(*)",
            kept_before="sum(earlier)",
            change="sum(later - earlier)",
            std_error="sqrt(count(*) * var_samp(later - earlier))",
        )
    )
    is_significant = "n_kept >= 10 AND abs(change) > 2 * std_error + 1e-6"
    return districts.select("*", *named(is_clear=is_significant))


def sample_units_pps(
    estimates: DataFrame, interval: int = 5_000, start: int = 2_500
) -> DataFrame:
    """Draw a systematic sample of units with probability proportional to size (PPS).

    Unit universes are accumulated in ``psu`` order within each province. The first selection point
    is at ``start`` outlets in the running total, followed by one every ``interval`` outlets.
    """
    if not 0 < start <= interval:
        raise ValueError("the first selection point must lie within the first interval")
    units = (
        estimates.filter("psu IS NOT NULL")
        .groupBy("governerate", "psu")
        .agg(*named(unit_universe=f"sum({AMOUNT})"))
        .filter("unit_universe > 0")
    )
    running_totals = running_sums(
        units, ["psu"], {"reach": "unit_universe"}, by=["governerate"]
    )

    def interval_index_expr(position: str) -> str:
        return f"floor(({position} - {start}) / {interval})"

    hits = f"{interval_index_expr('reach')} - {interval_index_expr('reach - unit_universe')}"
    return running_totals.select(*units.columns, *named(n_hits=hits)).filter(
        "n_hits > 0"
    )


def sampling_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard error of each district's universe, to distinguish change from noise."""
    return compute_district_errors(Tables(spark, data_dir).estimates)


def change_significance(
    spark: SparkSession, data_dir: str, waves: Sequence[int] = CURRENT_WAVES
) -> DataFrame:
    """Flag districts whose retained units changed significantly between waves."""
    return assess_change_significance(Tables(spark, data_dir).estimates, waves)


def backcheck_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select units for a field recount using PPS sampling within each province."""
    return sample_units_pps(Tables(spark, data_dir).estimates)
