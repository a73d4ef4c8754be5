"""Running sums and ranks over groups of any size.

A plain window sorts each group in a single task. Instead, rows are split into range partitions of
similar size, and each partition is summed locally and offset by the total of the preceding ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, desc, expr

from cellwave.functions import named
from cellwave.operators.joins import join_lookup, join_on
from cellwave.workspace import materialize


def running_sums(
    df: DataFrame,
    order_by: Sequence[str | Column],
    terms: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute running sums of ``terms`` within each ``by`` group, ordered by ``order_by``.

    A term named ``x`` adds two columns: ``x``, its sum up to and including the current row, and
    ``x_total``, its sum over the whole group. Terms must not be null. The order of rows that tie
    on ``order_by`` is nondeterministic.
    """
    partitioned = df.repartitionByRange(*by, *order_by)
    ranges = materialize(
        partitioned.select("*", *named(_range="spark_partition_id()", _all="0")),
        "ranges",
    )
    by = by or ["_all"]
    partition_keys = [*by, "_range"]
    window = Window.partitionBy(*partition_keys)
    running_window = window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums, global_sums = {}, {}
    for name, term in terms.items():
        total = expr(f"sum({term})")
        local_sums |= {
            f"_own_{name}": total.over(running_window),
            f"_piece_{name}": total.over(window),
        }
        global_sums[name] = f"coalesce(_before_{name}, 0) + _own_{name}"
        global_sums[f"{name}_total"] = f"coalesce(_group_{name}, _piece_{name})"
    # Only a partition's first and last groups can be split, so each broadcasts at most two rows.
    offsets = broadcast(_compute_partition_offsets(ranges, terms, by))
    joined = join_on(
        ranges.withColumns(local_sums), offsets, partition_keys, match_nulls=True
    )
    return joined.select(*df.columns, *named(global_sums))


def rank_descending(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank``, 1 plus the number of rows in the group with a larger ``value_col``.

    Also adds ``group_total``, the group's sum of ``value_col``. Ties are aggregated before ranking,
    so a skewed value reduces to one row. ``df`` is read twice and should be materialized.
    """
    value_counts = df.groupBy(*by, value_col).agg(*named(_ties="count(*)"))
    terms = {"place": "_ties", "group": f"_ties * {value_col}"}
    ranks = running_sums(value_counts, [desc(value_col)], terms, by).selectExpr(
        *by, value_col, "place - _ties + 1 AS rank", "group_total"
    )
    return join_lookup(df, ranks, [*by, value_col], match_nulls=True)


def _compute_partition_offsets(
    ranges: DataFrame, terms: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Compute per-partition offsets and group totals for groups that span multiple partitions.

    The windows run over one aggregated row per group and partition, not over the input rows.
    """
    group_window = f"PARTITION BY {', '.join(by)}"
    preceding_window = f"{group_window} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        ranges.groupBy(*by, "_range")
        .agg(*named({f"_{name}": f"sum({term})" for name, term in terms.items()}))
        .selectExpr(
            *by,
            "_range",
            f"count(*) OVER ({group_window}) AS _pieces",
            *(
                f"sum(_{name}) OVER ({preceding_window}) AS _before_{name}"
                for name in terms
            ),
            *(f"sum(_{name}) OVER ({group_window}) AS _group_{name}" for name in terms),
        )
        .filter("_pieces > 1")
    )
