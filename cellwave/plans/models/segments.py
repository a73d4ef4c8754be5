"""Cluster regions into peer groups by outlet type distribution, using k-means.

Outlet types are entered manually and have unbounded cardinality, so profiles are sparse vectors.
"""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_json, struct, to_json
from pyspark.sql.types import StructType

from cellwave.functions import named, quoted, record
from cellwave.layout import get_past_total_columns
from cellwave.operators.cleaning import filter_positive
from cellwave.operators.joins import join_lookup
from cellwave.operators.running import running_sums
from cellwave.sources.tables import Tables
from cellwave.workspace import materialize

VALUES_PER_TASK = 500_000
_MAX_STARTS = 20


def segment_regions(
    history: DataFrame, measure: str, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each region's ``universe``, ``segment_no`` and ``distance`` to its segment centroid.

    A region's profile is the fraction of its ``measure`` in each outlet type. Fewer than
    ``n_segments`` segments are used only if there are fewer distinct profiles.
    """
    cells = filter_positive(
        history.dropna(subset=["std_mbd", "oulet_type_name"]), measure
    )
    amounts = cells.groupBy("std_mbd", "oulet_type_name")
    amounts = materialize(
        amounts.agg(*named(amount=f"sum({quoted(measure)})")), "amounts"
    )
    types = amounts.select("oulet_type_name").distinct()
    type_indices = materialize(
        running_sums(types, types.columns, {"place": "1"}), "outlet-types"
    )
    regions = materialize(
        _build_profiles(join_lookup(amounts, type_indices, types.columns)), "profiles"
    )
    if not (n_values := amounts.count()):
        return regions.selectExpr(
            "std_mbd", "universe", "0 AS segment_no", "0D AS distance"
        )
    clustered = _assign_segments(
        regions, math.ceil(n_values / VALUES_PER_TASK), n_segments, seed
    )
    return _with_distances(materialize(clustered, "segments"))


def region_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regions into five peer groups by outlet type distribution, for comparison."""
    history = Tables(spark, data_dir).history
    return segment_regions(history, get_past_total_columns(history)[-1])


def _build_profiles(amounts: DataFrame) -> DataFrame:
    """Build each region's ``profile`` as a struct with the sparse vector schema."""
    regions = amounts.groupBy("std_mbd").agg(
        *named(
            universe="sum(amount)",
            n_types="int(max(place_total))",
            mix="sort_array(collect_list(struct(int(place - 1) AS place, amount)))",
        )
    )
    fractions = "transform(mix.amount, amount -> amount / universe)"
    profile = record(
        {"type": "0", "size": "n_types", "indices": "mix.place", "values": fractions}
    )
    return regions.select("std_mbd", "universe", *named(profile=profile))


def _with_distances(clustered: DataFrame) -> DataFrame:
    """Compute each region's Euclidean ``distance`` to its segment centroid.

    An outlet type absent from a region contributes its squared centroid value, so the profiles do
    not need to be densified.
    """
    entries = clustered.selectExpr(
        "*", "inline(arrays_zip(profile.indices, profile.values)) AS (place, fraction)"
    ).drop("profile")
    sums = entries.groupBy("segment_no", "place").agg(*named(total="sum(fraction)"))
    centroids = sums.join(clustered.groupBy("segment_no").count(), "segment_no")
    centroids = materialize(
        centroids.selectExpr("segment_no", "place", "total / count AS mean"), "means"
    )
    centroid_stats = centroids.groupBy("segment_no").agg(
        *named(n_types="count(*)", squares="sum(mean * mean)")
    )
    aggs = named(
        n_own="count(*)", apart="sum(pow(fraction - mean, 2))", met="sum(mean * mean)"
    )
    group_cols = ("std_mbd", "universe", "segment_no")
    regions = (
        join_lookup(entries, centroids, ["segment_no", "place"])
        .groupBy(*group_cols)
        .agg(*aggs)
    )
    absent_squares = "if(n_own = n_types, 0, greatest(squares - met, 0))"
    # There is one row per segment, so the broadcast size is independent of the number of regions.
    joined = regions.join(broadcast(centroid_stats), "segment_no")
    return joined.select(
        *group_cols, *named(distance=f"sqrt(apart + {absent_squares})")
    )


def _assign_segments(
    regions: DataFrame, n_partitions: int, n_segments: int, seed: int
) -> DataFrame:
    """Add the k-means cluster assignment as ``segment_no``.

    K-means initialization depends on partitioning and row order. Repartitioning and sorting by
    profile first makes the segments reproducible on any Spark cluster.
    """
    # Parsing JSON is the only way to build a sparse vector without leaving the JVM.
    as_json = to_json(struct("profile"))
    features = from_json(as_json, StructType().add("profile", VectorUDT()))["profile"]
    features = features.alias("features")
    profiles = (
        regions.groupBy("profile")
        .count()
        .repartition(n_partitions, "profile")
        .sortWithinPartitions("profile")
        .select(features, "count")
    )
    return (
        _fit_kmeans(profiles, n_segments, seed)
        .transform(regions.select("*", features))
        .drop("features")
    )


def _fit_kmeans(profiles: DataFrame, n_segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a segment is empty."""
    kmeans = KMeans(
        k=n_segments,
        weightCol="count",
        predictionCol="segment_no",
        maxIter=100,
        tol=1e-6,
    )
    for attempt in range(_MAX_STARTS):
        model = kmeans.setSeed(seed + attempt).fit(profiles)
        n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if n_nonempty == n_segments or n_nonempty == profiles.count():
            return model
    raise RuntimeError(f"k-means left a segment empty in each of {_MAX_STARTS} starts")
