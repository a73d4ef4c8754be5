"""Data quality checks for estimates: invalid rows, duplicates and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellwave.cycle import CURRENT_WAVES
from cellwave.functions import AMOUNT, finite, is_finite, literal, named, split_prefix
from cellwave.layout import ESTIMATE_KEY
from cellwave.operators.joins import join_lookup
from cellwave.operators.medians import median_and_mad
from cellwave.operators.revisions import HAS_KEY
from cellwave.sinks.destination import Destination
from cellwave.sources.tables import Tables
from cellwave.workspace import materialize


def split_valid_invalid(
    estimates: DataFrame, waves: Sequence[int] = CURRENT_WAVES
) -> tuple[DataFrame, DataFrame]:
    """Split estimates into valid and invalid rows, adding ``reasons`` to the invalid ones."""
    code_columns = ("geo_code", "psu_stratum", "outtypenm")
    flag_columns = ("bev_hand", "cig_hand")
    checks = {
        "no_psu": "psu IS NULL",
        "no_code": " OR ".join(
            f"coalesce(trim({code}), '') = ''" for code in code_columns
        ),
        "no_universe": f"{finite('universe')} IS NULL",
        "negative_universe": f"{finite('universe')} < 0",
        "bad_flag": " OR ".join(
            f"{finite(flag)} NOT IN (0, 1)" for flag in flag_columns
        ),
        "foreign_wave": f"wave IS NULL OR wave NOT IN ({', '.join(f'{wave:d}' for wave in waves)})",
    }
    reasons = ", ".join(
        f"if({condition}, {literal(name)}, NULL)" for name, condition in checks.items()
    )
    checked_df = estimates.selectExpr("*", f"concat_ws(',', {reasons}) AS reasons")
    return checked_df.filter("reasons = ''").drop("reasons"), checked_df.filter(
        "reasons <> ''"
    )


def find_duplicates(estimates: DataFrame) -> DataFrame:
    """Return duplicate keys and the surplus universe from all but their latest estimate."""
    by_amount_df = (
        estimates.filter(HAS_KEY)
        .groupBy(*ESTIMATE_KEY, *named(amount=AMOUNT))
        .agg(
            *named(n="count(*)", earliest="min(received_at)", latest="max(received_at)")
        )
    )
    by_key_df = by_amount_df.groupBy(*ESTIMATE_KEY).agg(
        *named(
            n_rows="sum(n)",
            n_amounts="count(*)",
            first_received="min(earliest)",
            last_received="max(latest)",
            surplus_universe="sum(n * amount) - max(struct(latest, amount)).amount",
        )
    )
    return by_key_df.filter("n_rows > 1")


def find_outliers(
    estimates: DataFrame, min_peers: int = 10, max_mads: float = 10
) -> DataFrame:
    """Return estimates more than ``max_mads`` MADs from their peer group's median.

    Peers share an outlet type and urbanity code. The median absolute deviation (MAD) has a floor
    of one outlet, so a group of nearly equal estimates does not flag every differing value.
    """
    peer_keys = ["outlettype", "urbanity_code"]
    finite_df = estimates.filter(is_finite("universe")).select(
        "psu",
        "wave",
        "geo_code",
        "outlettype",
        *named(urbanity_code=split_prefix("psu_stratum"), amount=AMOUNT),
    )
    peer_stats_df = (
        median_and_mad(finite_df, "amount", peer_keys)
        .filter(f"n_values >= {min_peers}")
        .selectExpr(*peer_keys, "median AS peer_median", "mad AS peer_mad")
    )
    joined_df = join_lookup(
        finite_df,
        materialize(peer_stats_df, "peers"),
        peer_keys,
        "inner",
        match_nulls=True,
    )
    return joined_df.filter(
        f"abs(amount - peer_median) > {max_mads} * greatest(peer_mad, 1)"
    )


def estimate_quarantine(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    waves: Sequence[int] = CURRENT_WAVES,
) -> DataFrame:
    """Write valid and invalid estimates separately; return the invalid rows with their reasons."""
    valid_df, invalid_df = split_valid_invalid(Tables(spark, data_dir).estimates, waves)
    published = Destination(spark, destination).publish(
        {"sound_estimates": valid_df, "quarantined_estimates": invalid_df}
    )
    return published["quarantined_estimates"].select(
        *ESTIMATE_KEY, "geo_code", "received_at", "reasons"
    )


def repeated_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate estimates, which the job sums, and the resulting overcount."""
    return find_duplicates(Tables(spark, data_dir).estimates)


def estimate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outliers among estimates with the same outlet type and urbanity."""
    return find_outliers(Tables(spark, data_dir).estimates)
