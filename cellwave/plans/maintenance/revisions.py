"""Apply revisions (corrections, additions and withdrawals) to persisted estimates and totals."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellwave.functions import AMOUNT, literal, named
from cellwave.layout import ESTIMATE_COLUMNS, ESTIMATE_KEY, ESTIMATE_NUMERIC_COLUMNS
from cellwave.operators.cells import sum_by_cell
from cellwave.operators.cleaning import null_non_finite
from cellwave.operators.joins import join_lookup, join_on
from cellwave.operators.reshape import union_by_name
from cellwave.operators.revisions import HAS_KEY, RECENCY, get_latest_revisions
from cellwave.parallel import run_concurrently
from cellwave.sinks.destination import Destination
from cellwave.sinks.tables import KeyedTable, SnapshotTable
from cellwave.sources.tables import Tables
from cellwave.workspace import materialize


class RevisedEstimates:
    """A cycle's persisted estimates, updated incrementally as revisions are released.

    A state table tracks the latest applied revision per key, including withdrawals. An older
    revision therefore never overwrites a newer one, regardless of batching or merge order.
    """

    def __init__(self, destination: Destination) -> None:
        self.table = destination.keyed("revised_estimates", ESTIMATE_KEY)
        self.keyless = destination.keyed("keyless_revisions", ["revision_id"])
        self._applied = destination.keyed("applied_revisions", ESTIMATE_KEY)

    def start(self, estimates: DataFrame) -> None:
        """Clear the applied revisions and overwrite the table with the source estimates."""
        if self._applied.exists():
            self._applied.replace(self._applied.without_rows())
        self.table.replace(
            estimates.selectExpr("*", "CAST(NULL AS BIGINT) AS revision_id")
        )

    def merge(self, revisions: DataFrame) -> None:
        """Merge revisions newer than those already applied, and quarantine any without a key.

        Revisions are marked as applied last, so an interrupted merge is fully repeated on rerun.
        """
        pending = get_latest_revisions(revisions)
        if self._applied.exists():
            applied = self._applied.read().selectExpr(
                *ESTIMATE_KEY, f"{RECENCY} AS applied"
            )
            joined = join_on(pending, applied, ESTIMATE_KEY)
            pending = joined.filter(f"applied IS NULL OR {RECENCY} > applied")
        pending = materialize(pending, "new-revisions")
        empty_target = self.table.without_rows()
        upserts = union_by_name(empty_target, pending.filter("NOT withdrawn")).select(
            empty_target.columns
        )
        write_tasks = (
            partial(self.table.replace_keys, upserts, pending.filter("withdrawn")),
            partial(
                self.keyless.upsert, revisions.filter(f"NOT ({HAS_KEY})").distinct()
            ),
        )
        run_concurrently(self.table.spark, write_tasks)
        self._applied.upsert(pending.select(*ESTIMATE_KEY, "revised_at", "revision_id"))

    def read(self) -> DataFrame:
        """Return the current estimates; ``revision_id`` is null for unrevised rows."""
        return self.table.read()


class RevisedTotals:
    """Persisted cell totals, updated from revisions without reaggregating all estimates.

    Each cell stores its baseline values alongside the current ones. Revision deltas are added to
    the baseline, so repeating a refresh does not double count.
    """

    def __init__(
        self, destination: Destination, estimates: DataFrame, mapping_lists: DataFrame
    ) -> None:
        self.table = destination.keyed("revised_totals", ["cellname"])
        self._estimates = estimates.select(*ESTIMATE_COLUMNS)
        self._lists = mapping_lists

    def start(self) -> None:
        """Overwrite the table with baseline totals computed from the source estimates."""
        sum_exprs = {"n_delivered": "1", "delivered": AMOUNT}
        baseline_totals = sum_by_cell(self._estimates, self._lists, sum_exprs)
        current_columns = named(n_estimates="n_delivered", universe="delivered")
        self.table.replace(baseline_totals.select("*", *current_columns))

    def refresh(self, revisions: DataFrame) -> DataFrame:
        """Update the totals from all ``revisions`` to date and return cells whose total changed."""
        cells = (
            self.table.read()
            .join(self._effect(revisions), "cellname", "full")
            .fillna(0)
        )
        revised_totals = cells.selectExpr(
            "cellname",
            "n_delivered",
            "delivered",
            "n_estimates AS n_before",
            "universe AS total_before",
            "n_delivered + n_added AS n_estimates",
            "delivered + added AS universe",
        )
        changed_cells = materialize(
            revised_totals.filter(
                "n_estimates <> n_before OR universe <> total_before"
            ),
            "changed-cells",
        )
        self.table.upsert(
            changed_cells.drop("n_before", "total_before"),
            remove="n_delivered = 0 AND n_estimates = 0",
        )
        changed_totals = changed_cells.filter("universe <> total_before")
        return changed_totals.selectExpr(
            "cellname", "total_before", "universe AS total_after"
        )

    def read(self) -> DataFrame:
        """Return the estimate count and universe for each cell that currently has estimates."""
        cells = self.table.read().filter("n_estimates > 0")
        return cells.select("cellname", "n_estimates", "universe")

    def _effect(self, revisions: DataFrame) -> DataFrame:
        """Compute the net delta per cell: the latest revisions minus the estimates they replace."""
        revised_keys = revisions.select(*ESTIMATE_KEY)
        superseded = join_lookup(self._estimates, revised_keys, ESTIMATE_KEY, "semi")
        upserts = (
            get_latest_revisions(revisions)
            .filter("NOT withdrawn")
            .select(*ESTIMATE_COLUMNS)
        )
        deltas = upserts.selectExpr("*", "1 AS sign").union(
            superseded.selectExpr("*", "-1")
        )
        return sum_by_cell(
            deltas, self._lists, {"n_added": "sign", "added": f"sign * {AMOUNT}"}
        )


def revision_upsert(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    restart: bool = False,
) -> DataFrame:
    """Apply corrections, additions and withdrawals, and return the updated estimates.

    The table is reinitialized from the source estimates if their files have changed or
    ``restart`` is set.
    """
    tables = Tables(spark, data_dir)
    output = Destination(spark, destination)
    revised_estimates = RevisedEstimates(output)
    initialize = partial(revised_estimates.start, tables.estimates)
    _initialize_if_stale(
        initialize,
        revised_estimates.table,
        tables.fingerprint("outlet_estimates"),
        restart,
    )
    revised_estimates.merge(tables.read("estimate_revisions"))
    code_columns = ("geo_code", "psu_stratum", "outtypenm")
    return null_non_finite(
        revised_estimates.read().select(
            *ESTIMATE_KEY, *code_columns, *ESTIMATE_NUMERIC_COLUMNS, "revision_id"
        )
    )


def revision_refresh(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    restart: bool = False,
) -> DataFrame:
    """Apply revisions to the persisted cell totals and return the cells whose total changed.

    The baseline totals are rebuilt if the estimate or mapping list files have changed or
    ``restart`` is set.
    """
    tables = Tables(spark, data_dir)
    totals = RevisedTotals(Destination(spark, destination), *tables.coded_estimates)
    fingerprint = tables.fingerprint("outlet_estimates", "geo_map", "map_sheet")
    _initialize_if_stale(totals.start, totals.table, fingerprint, restart)
    return totals.refresh(tables.read("estimate_revisions"))


def _initialize_if_stale(
    initialize: Callable[[], None], table: KeyedTable, fingerprint: str, restart: bool
) -> None:
    """Initialize the table if it is missing, its input fingerprint differs or ``restart`` is set.

    The fingerprint is written last, so an interrupted initialization is repeated on rerun.
    """
    fingerprint_table = SnapshotTable(table.spark, f"{table.path}/_inputs")
    is_current = (
        table.exists()
        and fingerprint_table.exists()
        and fingerprint_table.read().first()[0] == fingerprint
    )
    if restart or not is_current:
        initialize()
        single_row_df = table.spark.range(1, numPartitions=1)
        fingerprint_table.replace(
            single_row_df.select(*named(fingerprint=literal(fingerprint)))
        )
