"""Data quality checks that compare the lookup lists with the codes used in the estimates."""

from pyspark.sql import DataFrame, SparkSession

from cellwave.functions import AMOUNT, literal, named
from cellwave.operators.cells import LOOKUP_KEY_EXPRS
from cellwave.operators.joins import join_lookup, join_on
from cellwave.sources.tables import Tables

_ENTRY_KEY = ("list_name", "entry_code")
_IS_CODE_LIST = f"list_name IN ({', '.join(map(literal, LOOKUP_KEY_EXPRS))})"


def summarize_code_usage(estimates: DataFrame) -> DataFrame:
    """Count estimates and sum their ``universe`` per lookup list and code, in one pass."""
    codes_df = estimates.select(*named(LOOKUP_KEY_EXPRS, amount=AMOUNT)).unpivot(
        "amount", None, *_ENTRY_KEY
    )
    return codes_df.groupBy(*_ENTRY_KEY).agg(
        *named(n_estimates="count(*)", universe="sum(amount)")
    )


def find_unmapped(estimates: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return used codes with no label; ``is_listed`` separates blank labels from missing rows."""
    label_counts_df = (
        lookups.filter(_IS_CODE_LIST)
        .groupBy(*_ENTRY_KEY)
        .agg(*named(n_labels="count(entry_label)"))
    )
    usage_df = join_on(
        summarize_code_usage(estimates), label_counts_df, _ENTRY_KEY, match_nulls=True
    )
    return usage_df.filter("coalesce(n_labels, 0) = 0").selectExpr(
        *_ENTRY_KEY,
        "entry_code IS NOT NULL AND n_labels IS NOT NULL AS is_listed",
        "n_estimates",
        "universe AS lost_universe",
    )


def find_conflicts(estimates: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return codes with multiple labelled rows and the extra universe from the join fan-out."""
    duplicates_df = (
        lookups.filter(f"{_IS_CODE_LIST} AND entry_label IS NOT NULL")
        .groupBy(*_ENTRY_KEY)
        .agg(
            *named(
                n_entries="count(*)",
                entry_labels="array_join(sort_array(collect_set(entry_label)), '|')",
            )
        )
        .filter("n_entries > 1")
    )
    return join_on(
        duplicates_df, summarize_code_usage(estimates), _ENTRY_KEY, match_nulls=True
    ).selectExpr(
        *duplicates_df.columns,
        "coalesce(n_estimates, 0) AS n_estimates",
        "coalesce(universe, 0) * (n_entries - 1) AS extra_universe",
    )


def suggest_outlet_codes(
    estimates: DataFrame, lookups: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each unmapped outlet name to the closest code within ``max_edits``, if any.

    Matching ignores case and surrounding spaces, and ties go to the code listed first. Matching
    strings differ in length by at most ``max_edits``, so length is used as the join key.
    """
    codes_df = lookups.filter(
        "list_name = 'outlet' AND entry_code IS NOT NULL AND entry_label IS NOT NULL"
    ).selectExpr("*", "lower(trim(entry_code)) AS folded_code")
    lengths_expr = f"sequence(length(folded_code) - {max_edits}, length(folded_code) + {max_edits})"
    names_df = (
        estimates.filter("outtypenm IS NOT NULL")
        .groupBy("outtypenm")
        .agg(*named(n_estimates="count(*)"))
        .selectExpr(
            "*",
            "lower(trim(outtypenm)) AS folded_name",
            "length(folded_name) AS length",
        )
    )
    candidates_df = join_lookup(
        names_df,
        codes_df.selectExpr("*", f"explode({lengths_expr}) AS length"),
        ["length"],
    )
    best_match_expr = (
        "min(struct(edits, row_no, entry_code, entry_label)) FILTER (WHERE edits >= 0)"
    )
    return (
        candidates_df.selectExpr(
            "*", f"levenshtein(folded_name, folded_code, {max_edits}) AS edits"
        )
        .groupBy("outtypenm", "n_estimates")
        .agg(
            *named(is_mapped="bool_or(entry_code <=> outtypenm)", best=best_match_expr)
        )
        .filter("NOT is_mapped")
        .selectExpr(
            "outtypenm",
            "n_estimates",
            "best.entry_code AS suggested_code",
            "best.entry_label AS suggested_label",
            "best.edits AS edit_distance",
        )
    )


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes that drop estimates from the dashboard, with the universe lost per code."""
    return find_unmapped(*Tables(spark, data_dir).coded_estimates)


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes mapped more than once and the resulting overcount."""
    return find_conflicts(*Tables(spark, data_dir).coded_estimates)


def code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely code for each unmapped outlet name, to help fix the mapping."""
    tables = Tables(spark, data_dir)
    return suggest_outlet_codes(tables.estimates, tables.sheet_lists)
