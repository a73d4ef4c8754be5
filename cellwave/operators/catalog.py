"""The measure catalog: available measures, their families, and their chronological order.

Measure names do not sort chronologically, so catalog position is the only time axis. The catalog
has two representations. As a DataFrame it can hold one catalog per market and is joined to
long-format data. As a ``Catalog`` object it provides the column names for wide-format data.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, expr, row_number

from cellwave.cycle import FMCG, Cycle
from cellwave.errors import InputError
from cellwave.functions import literal, named, strip_text, text_array
from cellwave.operators.joins import join_lookup
from cellwave.operators.reshape import union_by_name, unpivot_metrics

log = logging.getLogger(__name__)

_MAX_UNKNOWN_NAMES_SHOWN = 20

PAIR_LABEL_EXPR = "measure_name || ' vs ' || next_measure"
PERCENT_PAIR_LABEL_EXPR = f"'% ' || {PAIR_LABEL_EXPR}"


class Measure(NamedTuple):
    """One cycle's total for one family."""

    name: str
    family: str | None


class Comparison(NamedTuple):
    """Two consecutive measures of a family."""

    family: str
    earlier: str
    later: str

    @property
    def label(self) -> str:
        """Dashboard label for the absolute difference."""
        return f"{self.earlier} vs {self.later}"

    @property
    def percent_label(self) -> str:
        """Dashboard label for the relative difference."""
        return f"% {self.label}"

    @property
    def column(self) -> str:
        """Column name for the absolute difference in a wide table."""
        return f"{self.earlier}_vs_{self.later}"

    @property
    def percent_column(self) -> str:
        """Column name for the relative difference in a wide table."""
        return f"pct_{self.column}"


@dataclass(frozen=True)
class Catalog:
    """The past measures of one history, oldest first, followed by those of ``cycle``."""

    past: tuple[Measure, ...]
    cycle: Cycle

    @property
    def measures(self) -> list[Measure]:
        """All measures in catalog order."""
        return [*self.past, *get_cycle_measures(self.cycle)]

    @property
    def compared(self) -> list[str]:
        """Names of all measures in the cycle's families, grouped by family."""
        return [
            name for family in self.cycle.families for name in self.series(family.name)
        ]

    @property
    def comparisons(self) -> list[Comparison]:
        """Pairs of consecutive measures within each of the cycle's families."""
        return [
            Comparison(family.name, earlier, later)
            for family in self.cycle.families
            for earlier, later in pairwise(self.series(family.name))
        ]

    def series(self, family: str = FMCG.name) -> list[str]:
        """Return the measure names of one family, oldest first."""
        return [measure.name for measure in self.measures if measure.family == family]


def get_cycle_measures(cycle: Cycle) -> list[Measure]:
    """Return the measures a cycle adds to a catalog: handlers first, then all outlets."""
    return [
        Measure(cycle.measure(family), family.name)
        for family in (*cycle.handlers, FMCG)
    ]


def infer_catalog(columns: Sequence[str], cycle: Cycle) -> Catalog:
    """Infer the catalog from the names and order of the history's measure columns."""
    past = (
        Measure(name, family.name)
        for family in cycle.families
        for name in family.series(columns)
    )
    return Catalog(tuple(past), cycle)


def get_catalog_entries(lists: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Deduplicate catalog entries by trimmed name, keeping the first and adding ``n_listings``."""
    return (
        lists.filter("list_name = 'catalog' AND entry_code IS NOT NULL")
        .groupBy(*scope, *named(measure_name=strip_text("entry_code")))
        .agg(
            *named(
                measure_family="min_by(entry_label, row_no)",
                row_no="min(row_no)",
                n_listings="count(*)",
            )
        )
    )


def load_catalog(
    lists: DataFrame, columns: Sequence[str], cycle: Cycle, strict: bool = False
) -> Catalog:
    """Validate the catalog list against the history's measure ``columns`` and add the cycle.

    Unknown names, duplicates and the current cycle's own measures are logged and skipped, or raise
    an error if ``strict`` is set. The number of unknown names collected to the driver is capped.
    """
    known_names = [*columns, *cycle.measures]
    entries_df = get_catalog_entries(lists)
    limit = len(known_names) + _MAX_UNKNOWN_NAMES_SHOWN
    is_unknown = expr(f"NOT array_contains({text_array(known_names)}, measure_name)")
    entries = entries_df.orderBy(is_unknown, "row_no").take(limit)
    past, errors = [], []
    for name, family, _, n_listings in sorted(entries, key=lambda entry: entry.row_no):
        if name in cycle.measures:
            errors.append(f"{name!r} belongs to the current cycle")
        elif name not in columns:
            errors.append(f"{name!r} is not a measure of the history")
        else:
            past.append(Measure(name, family))
        if n_listings > 1:
            errors.append(f"{name!r} is listed {n_listings} times")
    if len(entries) == limit and (n_omitted := entries_df.count() - limit):
        errors.append(f"{n_omitted:,} further names are not measures of the history")
    if errors:
        message = "the measure catalog is faulty: " + "; ".join(errors)
        if strict:
            raise InputError(message)
        log.warning(message)
    return Catalog(tuple(past), cycle)


def append_cycle(
    entries: DataFrame, cycle: Cycle, scope_df: DataFrame | None = None
) -> DataFrame:
    """Append the cycle's measures to the catalog entries and assign each row an ``ordinal``.

    If ``scope_df`` is given, such as a table of market ids, each of its rows gets its own catalog.
    """
    if scope_df is None:
        dummy_scope = entries.sparkSession.range(1, numPartitions=1)
        return append_cycle(
            entries.selectExpr("*", "0L AS id"), cycle, dummy_scope
        ).drop("id")
    scope = scope_df.columns
    cycle_entries = unpivot_metrics(
        scope_df,
        scope,
        "measure_name string, measure_family string, appended int",
        [
            (literal(name), literal(family), str(position))
            for position, (name, family) in enumerate(get_cycle_measures(cycle))
        ],
    )
    window = Window.partitionBy(*scope).orderBy(asc_nulls_first("appended"), "row_no")
    return union_by_name(entries, cycle_entries).select(
        *scope,
        "measure_name",
        "measure_family",
        row_number().over(window).alias("ordinal"),
    )


def pair_measures(
    catalog: DataFrame, cycle: Cycle, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``next_measure``, the next name in the family; null for families outside the cycle."""
    families = text_array(family.name for family in cycle.families)
    window = f"PARTITION BY {', '.join([*scope, 'measure_family'])} ORDER BY ordinal"
    lead_expr = f"lead(measure_name) OVER ({window})"
    return catalog.selectExpr(
        "*",
        f"if(array_contains({families}, measure_family), {lead_expr}, NULL) AS next_measure",
    )


def add_comparison_labels(paired_df: DataFrame) -> DataFrame:
    """Filter to rows with a ``next_measure`` and add the dashboard labels for each pair."""
    return paired_df.filter("next_measure IS NOT NULL").selectExpr(
        "*",
        f"{PAIR_LABEL_EXPR} AS ad",
        "measure_family AS ad_index",
        f"{PERCENT_PAIR_LABEL_EXPR} AS rd",
        "measure_family AS rd_index",
    )


def join_catalog(
    long_df: DataFrame, catalog: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left join long-format data to the catalog on ``scope`` and ``measure_name``."""
    return join_lookup(long_df, catalog, [*scope, "measure_name"])
