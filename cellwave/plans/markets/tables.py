"""Build the four dashboard tables for all markets, in long format as measures vary by market.

The input is ``Markets.measured``: history rows with a market-specific ``measures`` array.
"""

from pyspark.sql import DataFrame

from cellwave.cycle import FMCG, Cycle
from cellwave.functions import (
    finite,
    growth_ratio,
    label_or_zero,
    literal,
    named,
    or_zero,
    percent_difference,
    percent_of,
    record,
    text_array,
)
from cellwave.layout import (
    ATTRIBUTE_COLUMNS,
    COUNT_HEADERS,
    COUNT_COLUMNS,
    GROUP_COLUMNS,
)
from cellwave.operators.catalog import (
    PAIR_LABEL_EXPR,
    PERCENT_PAIR_LABEL_EXPR,
    add_comparison_labels,
)
from cellwave.operators.cleaning import filter_positive
from cellwave.operators.compare import GROWTH_LABEL, SHARE_SUFFIX
from cellwave.operators.joins import join_on
from cellwave.operators.totals import sum_measures
from cellwave.plans.markets.summary import CATALOG_FIELDS, MARKET

_ABSOLUTE = "universe - next_universe"
_RELATIVE = percent_difference("universe", "next_universe")
_SHARE = percent_of("universe", "market_universe")
_IS_TOTAL = f"measure_family = {literal(FMCG.name)}"
_SHARE_LABEL = f"if({_IS_TOTAL}, measure_name || {literal(SHARE_SUFFIX)}, NULL)"


def positive_values(market_rows: DataFrame) -> DataFrame:
    """Return each positive catalog measure value with its cell attributes and measure family.

    Null attributes are filled with '0', unless the attribute is null for the entire market.
    """
    non_null_counts = market_rows.groupBy(*MARKET).agg(
        *named({f"n_{c}": f"count({c})" for c in ATTRIBUTE_COLUMNS})
    )
    filled_attributes = named(
        {c: f"if(n_{c} > 0, {label_or_zero(c)}, NULL)" for c in ATTRIBUTE_COLUMNS}
    )
    exploded = (
        join_on(market_rows, non_null_counts, MARKET)
        .select(*MARKET, "row_no", *filled_attributes, "measures")
        .selectExpr("*", "inline(measures)")
    )
    filled_family = named(measure_family=label_or_zero("measure_family"))
    return filter_positive(exploded, "universe").select(
        *MARKET,
        "row_no",
        *ATTRIBUTE_COLUMNS,
        "measure_name",
        "universe",
        *filled_family,
    )


def group_sums(market_rows: DataFrame, cycle: Cycle) -> DataFrame:
    """Sum each compared measure, its next measure and both count columns by market and group."""
    families_expr = text_array(family.name for family in cycle.families)
    exploded = (
        market_rows.selectExpr(
            *MARKET, *GROUP_COLUMNS, *COUNT_COLUMNS, "inline(measures)"
        )
        .selectExpr(
            "*", f"array_position({families_expr}, measure_family) AS family_no"
        )
        .filter("family_no > 0")
    )
    sum_columns = ["universe", "next_universe", *COUNT_COLUMNS]
    return sum_measures(
        exploded, GROUP_COLUMNS, sum_columns, by=[*MARKET, "family_no", *CATALOG_FIELDS]
    )


def group_differences(group_totals: DataFrame) -> DataFrame:
    """Compute absolute and relative differences per group and comparison.

    Division by zero yields 0.
    """
    difference_columns = named(
        absolute_difference_value=or_zero(_ABSOLUTE),
        relative_difference_value=or_zero(_RELATIVE),
    )
    label_columns = ("ad", "ad_index", "rd", "rd_index")
    return add_comparison_labels(group_totals).select(
        *MARKET, *GROUP_COLUMNS, *label_columns, *difference_columns
    )


def group_shares(group_totals: DataFrame) -> DataFrame:
    """Compute each group's percentage of its market's outlets per cycle."""
    column_exprs = dict(
        zip(GROUP_COLUMNS, GROUP_COLUMNS), variable=_SHARE_LABEL, value=finite(_SHARE)
    )
    share_columns = named(
        {f"{name}_contri": expr for name, expr in column_exprs.items()}
    )
    return _with_market_universe(group_totals.filter(_IS_TOTAL)).select(
        *MARKET, *share_columns
    )


def group_overview(group_totals: DataFrame) -> DataFrame:
    """Build one row per group, with its market's wide-table columns in a ``figures`` array.

    The array order is sums, counts, count growth, differences, then shares.
    """
    measure_expr = record(
        {
            "family_no": "family_no",
            "ordinal": "ordinal",
            "total": _figure("measure_name", "universe"),
            "absolute": _figure(PAIR_LABEL_EXPR, _ABSOLUTE),
            "relative": _figure(PERCENT_PAIR_LABEL_EXPR, _RELATIVE),
            "share": _figure(_SHARE_LABEL, _SHARE),
        }
    )
    count_exprs = {name: f"max({name})" for name in COUNT_COLUMNS}
    aggregated = (
        _with_market_universe(group_totals)
        .groupBy(*MARKET, *GROUP_COLUMNS)
        .agg(*named(count_exprs, m=f"sort_array(collect_list({measure_expr}))"))
    )
    previous_col, current_col = COUNT_COLUMNS
    count_metrics = [
        _figure(literal(header), column) for header, column in COUNT_HEADERS.items()
    ]
    count_metrics.append(
        _figure(literal(GROWTH_LABEL), growth_ratio(current_col, previous_col))
    )
    metrics_expr = f"concat(m.total, array({', '.join(count_metrics)}), m.absolute, m.relative, m.share)"
    return aggregated.selectExpr(
        *MARKET,
        *GROUP_COLUMNS,
        f"filter({metrics_expr}, cell -> cell.figure IS NOT NULL) AS figures",
    )


def _figure(label_expr: str, value_expr: str) -> str:
    return record({"figure": label_expr, "value": finite(value_expr)})


def _with_market_universe(group_totals: DataFrame) -> DataFrame:
    join_keys = [*MARKET, "ordinal"]
    market_totals = (
        group_totals.filter(_IS_TOTAL)
        .groupBy(*join_keys)
        .agg(*named(market_universe="sum(universe)"))
    )
    return join_on(group_totals, market_totals, join_keys)
