"""Confidence intervals for handler shares, using a cluster bootstrap over sampling units.

Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): in each resample, every unit gets an
independent Poisson(1) weight. Each task can therefore resample its own partition and emit only
partial sums. The weights are derived from a hash of the unit, so they are deterministic regardless
of partitioning or task retries.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cellwave.cycle import BEV, Family
from cellwave.functions import AMOUNT, named
from cellwave.operators.cells import family_value_expr
from cellwave.operators.totals import sum_by
from cellwave.sources.tables import Tables

_Batches = Iterator[pa.RecordBatch]
_UNITS_PER_CHUNK = 2_048


def bootstrap_shares(
    estimates: DataFrame,
    family: Family = BEV,
    resamples: int = 400,
    min_units: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Estimate the family's ``share`` of the universe for each outlet type.

    Includes the standard error and 95% confidence interval, which are null for outlet types with
    fewer than ``min_units`` units.
    """
    units = (
        estimates.filter("psu IS NOT NULL")
        .groupBy("outlettype", "psu")
        .agg(
            *named(
                total=f"sum({AMOUNT})",
                handled=f"coalesce(sum({family_value_expr(family)}), 0)",
            )
        )
        .filter("total > 0")
        .selectExpr(
            "outlettype", f"xxhash64({seed:d}, psu) AS seed", "total", "handled"
        )
    )
    key_type = units.schema["outlettype"].dataType.simpleString()
    partial_sums = units.sortWithinPartitions("outlettype").mapInArrow(
        _make_resampler(resamples),
        f"outlettype {key_type}, resample bigint, n double, total double, handled double",
    )
    shares = sum_by(
        partial_sums, ["outlettype", "resample"], ["n", "total", "handled"]
    ).selectExpr("*", "try_divide(handled, total) AS share")
    type_stats = shares.groupBy("outlettype").agg(
        *named(
            n_units="bigint(max(n) FILTER (WHERE resample = 0))",
            share="max(share) FILTER (WHERE resample = 0)",
            spread="stddev(share) FILTER (WHERE resample > 0)",
            bounds="percentile(share, array(0.025D, 0.975D)) FILTER (WHERE resample > 0)",
        )
    )
    metrics = {
        "std_error": "spread",
        "share_low": "bounds[0]",
        "share_high": "bounds[1]",
    }
    masked = {
        name: f"if(n_units >= {min_units}, {expr}, NULL)"
        for name, expr in metrics.items()
    }
    return type_stats.select("outlettype", "n_units", "share", *named(masked))


def bootstrap_handler_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet type's share of beverage handlers with a bootstrap confidence interval."""
    shares = bootstrap_shares(Tables(spark, data_dir).estimates)
    return shares.withColumnRenamed("share", "bev_share")


def _make_resampler(resamples: int) -> Callable[[_Batches], _Batches]:
    """Build a ``mapInArrow`` function that emits partial sums for each resample.

    Resample 0 is the original sample.
    """
    # Inverse CDF lookup table that maps 16 random bits to a Poisson(1) count.
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    poisson_table = np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(
        np.uint8
    )

    def draw_weights(seeds: np.ndarray) -> np.ndarray:
        # The SplitMix64 generator (Steele, Lea and Flood, 2014) with its published constants.
        offsets = np.arange(1, resamples // 4 + 2, dtype=np.uint64) * 0x9E3779B97F4A7C15
        bits = seeds.view(np.uint64)[:, None] + offsets
        bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
        bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
        weights = poisson_table[
            (bits ^ (bits >> 31)).view(np.uint16)[:, : resamples + 1]
        ]
        weights[:, 0] = 1
        return weights

    def resample_partition(batches: _Batches) -> _Batches:
        for batch in batches:
            seeds = batch["seed"].to_numpy()
            values = np.stack([np.ones(len(batch)), batch["total"], batch["handled"]])
            type_codes = (
                batch["outlettype"].dictionary_encode("encode").indices.to_numpy()
            )
            type_boundaries = np.flatnonzero(np.diff(type_codes)) + 1
            starts = np.union1d(type_boundaries, range(0, len(batch), _UNITS_PER_CHUNK))
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                sums = values[:, start:stop] @ draw_weights(seeds[start:stop])
                keys = [
                    batch["outlettype"].take([start] * (resamples + 1)),
                    range(resamples + 1),
                ]
                yield pa.record_batch(
                    [*keys, *sums],
                    names=["outlettype", "resample", "n", "total", "handled"],
                )

    return resample_partition
