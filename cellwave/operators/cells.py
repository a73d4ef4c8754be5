"""Map the estimation tool's codes to standard cells and aggregate estimates into cell totals.

Code lists are stored in one table with ``list_name``, ``entry_code`` and ``entry_label``. Joins on
codes are exact and null-safe, and a code listed twice double-counts its estimates. If ``scope``
names columns, such as ``market_id``, each combination of their values has its own lists.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from cellwave.cycle import Cycle, Family
from cellwave.errors import InputError, require_columns
from cellwave.functions import AMOUNT, compose_key, literal, named, quoted, split_prefix
from cellwave.layout import GIVEN_URBANITY
from cellwave.operators.cleaning import null_non_finite
from cellwave.operators.joins import join_lookup, join_on
from cellwave.operators.reshape import unpivot_metrics
from cellwave.operators.sizing import is_small
from cellwave.operators.totals import sum_by

# An estimate's join key for each code list. A null stratum is looked up as the string 'nan',
# so it never matches the label of a blank urbanity code.
LOOKUP_KEY_EXPRS = {
    "geo": "string(geo_code)",
    "urbanity": f"coalesce({split_prefix('psu_stratum')}, 'nan')",
    "outlet": "string(outtypenm)",
}
_CELL_NAME_EXPR = compose_key("geo_label", "urbanity_label", "outlet_label")


def label_estimates(
    estimates: DataFrame, lists: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the geo, urbanity and outlet labels and ``cellname``; unmapped codes yield null."""
    code_exprs = _code_columns(estimates)
    df = estimates.select("*", *named(code_exprs))
    for name in LOOKUP_KEY_EXPRS:
        labels = _get_label_lookup(lists, name, scope)
        df = join_lookup(df, labels, [*scope, f"_{name}"], match_nulls=True)
    return df.selectExpr("*", f"{_CELL_NAME_EXPR} AS cellname").drop(*code_exprs)


def sum_by_cell(
    estimates: DataFrame,
    lists: DataFrame,
    terms: Mapping[str, str],
    by: Sequence[str] = (),
    scope: Sequence[str] = (),
    sum_first: bool = True,
) -> DataFrame:
    """Sum each expression in ``terms`` per cell and ``by``, dropping unmapped estimates.

    Small lists are broadcast. Before a large list is joined, the estimates are pre-aggregated per
    code combination to reduce skew: a district with a third of all rows shrinks to one row per
    urbanity and outlet type. Disable ``sum_first`` for streams, or if the cardinality of ``by`` is
    too high for pre-aggregation to help; hot keys are then salted instead.
    """
    df = estimates.select(*scope, *by, *named(_code_columns(estimates) | terms))
    lookups = {
        f"_{name}": _get_label_lookup(lists, name, scope) for name in LOOKUP_KEY_EXPRS
    }
    large_lookup_keys = [key for key, labels in lookups.items() if not is_small(labels)]

    def join_labels(df: DataFrame, labels: DataFrame, key: str) -> DataFrame:
        join_fn = join_on if sum_first else join_lookup
        return join_fn(df, labels, [*scope, key], "inner", match_nulls=True).drop(key)

    for key, labels in lookups.items():
        if key not in large_lookup_keys:
            df = join_labels(df, broadcast(labels), key)
    if large_lookup_keys and sum_first:
        df = sum_by(df, [name for name in df.columns if name not in terms], terms)
    for key in large_lookup_keys:
        df = join_labels(df, lookups[key], key)
    df = df.selectExpr("*", f"{_CELL_NAME_EXPR} AS cellname")
    return sum_by(df, [*scope, "cellname", *by], terms)


def family_value_expr(family: Family, value: str = AMOUNT) -> str:
    """Build a SQL expression that is ``value`` for estimates in ``family`` and null otherwise.

    Its sum distinguishes a family with no estimates (null) from one whose estimates total 0.
    """
    return f"if({quoted(family.flag)} = 1, {value}, NULL)" if family.flag else value


def compute_cycle_totals(
    estimates: DataFrame,
    lists: DataFrame,
    cycle: Cycle,
    by: Sequence[str] = (),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute all of the cycle's measures per cell in a single pass over the estimates."""
    _require_flags(estimates, cycle.families)
    terms = {
        cycle.measure(family): family_value_expr(family) for family in cycle.families
    }
    return sum_by_cell(estimates, lists, terms, by, scope)


def compute_family_totals(
    estimates: DataFrame, lists: DataFrame, families: Sequence[Family]
) -> DataFrame:
    """Compute the estimate count and universe for each cell and family that has estimates."""
    _require_flags(estimates, families)
    terms, metrics = {}, []
    for position, family in enumerate(families):
        count_col = f"count_{position}"
        total_col = f"total_{position}"
        terms[count_col] = family_value_expr(family, "1")
        terms[total_col] = family_value_expr(family)
        metrics.append((literal(family.name), count_col, total_col))
    schema_ddl = "measure_family string, n_estimates bigint, universe double"
    totals = sum_by_cell(estimates, lists, terms)
    return unpivot_metrics(totals, ["cellname"], schema_ddl, metrics).filter(
        "n_estimates IS NOT NULL"
    )


def attach_measures(
    cells: DataFrame, totals: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left join the totals on ``cellname``; rows that share a cell each get its full totals."""
    return join_lookup(cells, totals, [*scope, "cellname"])


def normalize_history(history: DataFrame) -> DataFrame:
    """Rename ``std_cell`` to ``cellname`` and replace non-finite numbers with null."""
    return null_non_finite(history).withColumnRenamed("std_cell", "cellname")


def add_cycle(
    estimates: DataFrame, history: DataFrame, lists: DataFrame, cycle: Cycle
) -> DataFrame:
    """Build the cell summary by adding the cycle's cell totals to every history row.

    The history defines the set of cells; cells found only in the estimates are dropped.
    """
    require_new_cycle(history, cycle)
    return attach_measures(
        normalize_history(history), compute_cycle_totals(estimates, lists, cycle)
    )


def require_new_cycle(history: DataFrame, cycle: Cycle) -> None:
    """Raise ``InputError`` if the history already contains the cycle (case-insensitive)."""
    new_measures = {measure.lower() for measure in cycle.measures}
    if existing := [name for name in history.columns if name.lower() in new_measures]:
        raise InputError(
            f"the history already holds cycle {cycle.name}: {', '.join(existing)}"
        )


def normalize_numeric_codes(
    estimates: DataFrame, lists: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Strip leading zeros from all-digit codes in both tables, so that 007 matches 7."""

    def strip_zeros(code: str) -> str:
        return rf"regexp_replace({code}, '^0+(?=[0-9]++\\z)', '')"

    geo, urbanity, outlet = (
        F.expr(strip_zeros(code)) for code in _code_columns(estimates).values()
    )
    entry_code = F.expr(
        f"if(list_name = 'catalog', entry_code, {strip_zeros('entry_code')})"
    )
    return (
        estimates.withColumns(
            {"geo_code": geo, GIVEN_URBANITY: urbanity, "outtypenm": outlet}
        ),
        lists.withColumn("entry_code", entry_code),
    )


def _code_columns(estimates: DataFrame) -> dict[str, str]:
    overrides = (
        {"urbanity": f"string({GIVEN_URBANITY})"}
        if GIVEN_URBANITY in estimates.columns
        else {}
    )
    return {f"_{name}": expr for name, expr in (LOOKUP_KEY_EXPRS | overrides).items()}


def _get_label_lookup(lists: DataFrame, name: str, scope: Sequence[str]) -> DataFrame:
    entries = lists.filter(f"list_name = {literal(name)} AND entry_label IS NOT NULL")
    return entries.selectExpr(
        *scope, f"entry_code AS _{name}", f"entry_label AS {name}_label"
    )


def _require_flags(estimates: DataFrame, families: Sequence[Family]) -> None:
    flags = [family.flag for family in families if family.flag]
    require_columns(estimates, flags, "the table of estimates")
