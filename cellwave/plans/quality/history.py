"""Data quality checks for the manually maintained summary sheet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellwave.cycle import FAMILIES, FMCG
from cellwave.functions import compose_key, literal, named, quoted
from cellwave.layout import (
    CELL_LABEL_COLUMNS,
    COUNT_COLUMNS,
    get_measure_columns,
    get_numeric_columns,
)
from cellwave.operators.cleaning import drop_empty_rows, null_non_finite
from cellwave.operators.joins import join_lookup
from cellwave.operators.reshape import unpivot_metrics
from cellwave.sources.tables import Tables


def check_history(history: DataFrame) -> DataFrame:
    """Return one row per history row and failed check. Blank rows and missing numbers pass."""
    measures = get_measure_columns(history)
    duplicates_df = (
        history.filter("std_cell IS NOT NULL")
        .groupBy("std_cell")
        .agg(*named(is_repeated="count(*) > 1"))
        .filter("is_repeated")
    )
    checks = {
        "no_name": "std_cell IS NULL",
        "no_group": "std_mbd IS NULL OR urbanity IS NULL",
        "repeated_cell": "is_repeated",
        "name_mismatch": f"std_cell <> {compose_key(*CELL_LABEL_COLUMNS)}",
        "negative_value": " OR ".join(
            f"{quoted(name)} < 0" for name in (*measures, *COUNT_COLUMNS)
        ),
        "handlers_exceed_total": _handlers_exceed_total(measures),
    }
    results_df = unpivot_metrics(
        join_lookup(
            null_non_finite(drop_empty_rows(history)), duplicates_df, ["std_cell"]
        ),
        ["row_no", "std_cell"],
        "problem string, applies boolean",
        [(literal(name), condition) for name, condition in checks.items()],
    )
    return results_df.filter("applies").select("row_no", "problem", "std_cell")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with completeness counts and, if numeric, its sum, in one pass."""
    numeric_columns = set(get_numeric_columns(df))
    agg_exprs, metrics = {"n_rows": "count(*)"}, []
    for i, name in enumerate(df.columns):
        agg_exprs[f"filled_{i}"] = f"count({quoted(name)})"
        if name in numeric_columns:
            agg_exprs[f"positive_{i}"] = f"count_if({quoted(name)} > 0)"
            agg_exprs[f"total_{i}"] = f"coalesce(sum(double({quoted(name)})), 0)"
        numeric_stats = (
            (f"positive_{i}", f"total_{i}")
            if name in numeric_columns
            else ("NULL", "NULL")
        )
        null_stats = (f"filled_{i}", f"n_rows - filled_{i}", f"filled_{i} = 0")
        metrics.append((literal(name), *null_stats, *numeric_stats))
    return unpivot_metrics(
        null_non_finite(df).agg(*named(agg_exprs)),
        [],
        "column_name string, n_filled bigint, n_missing bigint, is_empty boolean, "
        "n_positive bigint, grand_total double",
        metrics,
    )


def history_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row-level errors in the summary sheet that distort the dashboard."""
    return check_history(Tables(spark, data_dir).history)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which history columns are empty and the grand total of each numeric column."""
    return profile_columns(Tables(spark, data_dir).history.drop("row_no"))


def _handlers_exceed_total(measures: Sequence[str]) -> str:
    """Build a SQL predicate for any handler measure exceeding its cycle's all-outlet total."""
    total_by_cycle = {FMCG.cycle_of(name): name for name in FMCG.series(measures)}
    conditions = [
        f"{quoted(name)} > {quoted(total_by_cycle[family.cycle_of(name)])}"
        for family in FAMILIES
        for name in measures
        if family.flag and family.cycle_of(name) in total_by_cycle
    ]
    return " OR ".join(conditions) or "false"
