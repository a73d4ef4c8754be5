"""Model the probability that an estimate's outlets handle beverages, to impute missing flags.

The estimates are aggregated in one pass to counts per feature combination. The model has three
levels:

1. the base rate of the outlet type;
2. an odds ratio for the context (urbanity, tobacco, food), shared by all outlet types and fitted
   with one ridge-penalised Newton step of a logistic regression;
3. the combination's observed rate, blended with that prediction according to its row count.

Rare or unseen combinations are therefore shrunk towards the prediction, while frequent ones stay
close to their observed rate. Finally, the probabilities are calibrated to sum to the observed
number of handlers.
"""

from pyspark.sql import DataFrame, SparkSession

from cellwave.functions import named, split_prefix
from cellwave.operators.joins import join_lookup
from cellwave.operators.totals import with_overall
from cellwave.sources.tables import Tables
from cellwave.workspace import materialize

CONTEXT_FEATURES = {
    "urbanity_code": split_prefix("psu_stratum"),
    "sells_tobacco": "cig_hand <=> 1",
    "sells_food": "food_hand <=> 1",
}

FLAG_COUNTS = {
    "n_known": "count_if(bev_hand IN (0, 1))",
    "n_handlers": "count_if(bev_hand = 1)",
    "n_unknown": "count(*) - count_if(bev_hand IN (0, 1))",
}

_RATE = "try_divide(sum(n_handlers), sum(n_known))"


def fit_beverage_flag(estimates: DataFrame) -> DataFrame:
    """Return one row per feature combination, with its counts and fitted ``probability``."""
    grouped = estimates.groupBy("outlettype", *named(CONTEXT_FEATURES))
    return fit_from_counts(grouped.agg(*named(FLAG_COUNTS)))


def fit_from_counts(
    counts: DataFrame, prior_rows: int = 30, ridge: int = 4
) -> DataFrame:
    """Add ``probability`` to the ``FLAG_COUNTS`` of each outlet type and context.

    The prediction for a combination acts as a prior with a pseudo-count of ``prior_rows``.
    """
    counts = materialize(counts, "flag-counts")
    type_rates = counts.groupBy("outlettype").agg(*named(type_rate=_RATE))
    base_rates = with_overall(
        join_lookup(counts, type_rates, ["outlettype"], match_nulls=True),
        counts.agg(*named(rate=_RATE)),
    ).select(*counts.columns, *named(rate="coalesce(type_rate, overall.rate, 0.5D)"))
    base_rates = materialize(base_rates, "flag-rates")

    step = f"sum(n_handlers - n_known * rate) / (sum(n_known * rate * (1 - rate)) + {ridge})"
    odds_ratios = base_rates.groupBy(*CONTEXT_FEATURES).agg(
        *named(odds=f"exp(greatest(-3, least({step}, 3)))")
    )
    predicted = "rate * odds / (rate * odds + (1 - rate))"
    probability = (
        f"(n_handlers + {prior_rows} * ({predicted})) / (n_known + {prior_rows})"
    )
    scored = join_lookup(
        base_rates, odds_ratios, list(CONTEXT_FEATURES), match_nulls=True
    )
    return _calibrate(scored.select(*counts.columns, *named(raw=probability)))


def handler_flag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the beverage handler model, so that missing flags need not default to 0."""
    return fit_beverage_flag(Tables(spark, data_dir).estimates)


def _calibrate(scored: DataFrame) -> DataFrame:
    """Calibrate ``raw`` to the observed rate by scaling down the overpredicted class."""
    rates = named(
        observed=_RATE, expected="try_divide(sum(n_known * raw), sum(n_known))"
    )
    probability = """CASE WHEN expected > observed THEN raw * observed / expected
                          WHEN expected < observed
                          THEN 1 - (1 - raw) * (1 - observed) / (1 - expected)
                          ELSE raw END"""
    with_rates = with_overall(scored, scored.agg(*rates)).select(
        *scored.columns, "overall.*"
    )
    return with_rates.select("*", *named(probability=probability)).drop(
        "raw", "observed", "expected"
    )
