"""Build reporting areas by merging regions that share a geography code."""

from pyspark.sql import DataFrame, SparkSession

from cellwave.functions import AMOUNT, named
from cellwave.operators.components import EDGES_PER_TASK, connected_components
from cellwave.operators.joins import join_lookup
from cellwave.operators.reshape import union_by_name
from cellwave.sources.tables import Tables
from cellwave.workspace import materialize


def merge_regions(
    geo_map: DataFrame, estimates: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each region with the name, size and universe of its reporting area.

    Each code is assigned to its region with the minimum label, and its other regions are linked to
    that one. This yields one edge per mapping row instead of one per pair of regions, and counts
    each estimate once.
    """
    mappings = geo_map.select("geo_code", "geo_label").dropna()
    owners = mappings.groupBy("geo_code").agg(*named(owner="min(geo_label)"))
    edges = join_lookup(mappings, owners, ["geo_code"]).selectExpr(
        "geo_label AS a", "owner AS b"
    )
    components = connected_components(edges, edges_per_task).withColumnRenamed(
        "node", "geo_label"
    )

    amounts = estimates.groupBy("geo_code").agg(*named(amount=f"sum({AMOUNT})"))
    assigned = owners.join(amounts, "geo_code", "left").withColumnRenamed(
        "owner", "geo_label"
    )
    regions = (
        union_by_name(assigned, mappings.select("geo_label"))
        .groupBy("geo_label")
        .agg(*named(n_codes="count(geo_code)", amount="coalesce(sum(amount), 0)"))
        .join(components, "geo_label", "left")
        .selectExpr(
            "geo_label", "n_codes", "amount", "coalesce(component, geo_label) AS area"
        )
    )
    regions = materialize(regions, "regions")
    areas = regions.groupBy("area").agg(
        *named(
            area_name="min(geo_label)",
            n_regions="count(*)",
            n_codes="sum(n_codes)",
            area_universe="sum(amount)",
        )
    )
    return join_lookup(regions.select("geo_label", "area"), areas, ["area"]).drop(
        "area"
    )


def linked_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge regions that share geography codes into areas, aggregating without double counting."""
    tables = Tables(spark, data_dir)
    return merge_regions(tables.read("geo_map"), tables.estimates)
