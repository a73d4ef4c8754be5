"""Cell totals partitioned by fieldwork wave, so each wave can be recomputed independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellwave.cycle import BEV, FMCG, TOB
from cellwave.operators.cells import family_value_expr, sum_by_cell
from cellwave.sinks.destination import Destination
from cellwave.sinks.tables import KeyedTable, PartitionedTable
from cellwave.sources.tables import Tables

_SCHEMA = "cellname string, wave int, ue_all double, bev double, tob double"
_TOTALS = {
    "ue_all": family_value_expr(FMCG),
    "bev": family_value_expr(BEV),
    "tob": family_value_expr(TOB),
}


def store_wave_totals(
    table: KeyedTable,
    estimates: DataFrame,
    mapping_lists: DataFrame,
    only: Sequence[int | None] | None = None,
) -> None:
    """Overwrite the totals for all waves, or for those listed in ``only``.

    A None entry in ``only`` selects the unknown (null) wave. If a selected wave no longer has
    estimates, its totals are deleted.
    """
    if only is None:
        table.replace(sum_by_cell(estimates, mapping_lists, _TOTALS, by=["wave"]))
        return
    wave_filter = col("wave").isin([wave for wave in only if wave is not None])
    if None in only:
        wave_filter |= col("wave").isNull()
    totals = sum_by_cell(
        estimates.filter(wave_filter), mapping_lists, _TOTALS, by=["wave"]
    )
    table.replace_keys(
        totals, table.spark.createDataFrame([(wave,) for wave in only], "wave int")
    )


def wave_backfill(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    only: Sequence[int | None] | None = None,
) -> DataFrame:
    """Backfill cell totals for all waves, or those in ``only``, and return the full table."""
    path = Destination(spark, destination).path("wave_totals")
    table = PartitionedTable(spark, path, ["wave"], _SCHEMA)
    store_wave_totals(table, *Tables(spark, data_dir).coded_estimates, only)
    return table.read()
