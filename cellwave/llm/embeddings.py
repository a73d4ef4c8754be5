"""Near-duplicate embedding detection using an exact pigeonhole similarity join over subspaces.

Unit vectors with a cosine similarity of at least ``t`` are within a squared distance of ``2 - 2t``.
Vectors are rotated to spread that distance evenly across dimensions, then split into blocks. By the
pigeonhole principle, a similar pair is within the proportional distance budget of at least one
block, so no pair is missed. Each block is range-joined on a grid, with every vector probing the
cells within its budget, and candidate pairs are verified against the full vectors.

The grid prunes a larger fraction of pairs as the table grows, but the work still grows much faster
than the table. Cells are therefore joined in multiple passes. Each pass shuffles at most a few
copies of the table, materializes its edges and cleans up its shuffle files.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame

from cellwave.functions import named
from cellwave.llm.batches import Batches
from cellwave.llm.groups import assign_component_ids, union_components
from cellwave.llm.rows import deduplicate_by_id
from cellwave.operators.joins import join_lookup
from cellwave.operators.running import running_sums
from cellwave.workspace import materialize, eager_shuffle_cleanup

_CELL_KEY = ["width", "block", "cell"]
_TILES_PER_CORE = 8
_PROBE_BATCH_SIZE = 2**16
_POINTS_PER_BOX = 2**8
_CANDIDATE_BATCH_SIZE = 2**11
_PAIR_BATCH_SIZE = 2**13
# Tolerances ensure that rounding errors can only add candidates, never drop them.
_DOUBLE_SLACK, _FLOAT_SLACK = 1e-9, 1e-5


@dataclass(frozen=True)
class SubspaceJoinConfig:
    """Similarity join settings. Only the ``min_cosine`` threshold affects the result.

    The grid scales with the table so that each cell's home vectors total about ``tile_values``
    values. Larger cells are split into tiles of that size, and a task holds at most two tiles.
    A pass ends once it has shuffled ``copies_per_pass`` times the table and kept all cores busy.
    """

    min_cosine: float = 0.9
    block_size: int = 8
    tile_values: int = 2**21
    copies_per_pass: int = 2
    seed: int = 0

    def rotation(self, width: int) -> np.ndarray:
        """Return a seeded random orthogonal matrix that is identical across tasks."""
        return np.linalg.qr(
            np.random.default_rng(self.seed).normal(size=(width, width))
        ).Q

    def blocks(self, width: int) -> list[tuple[slice, float]]:
        """Return the dimension slice and squared-distance budget of each block."""
        budget_per_dim = (2 - 2 * self.min_cosine + _DOUBLE_SLACK) / width
        slices = [
            slice(i, i + self.block_size) for i in range(0, width, self.block_size)
        ]
        return [(dims, len(range(width)[dims]) * budget_per_dim) for dims in slices]


class _Grid(NamedTuple):
    """A grid with ``2 ** n_cuts`` cells per block, numbered consecutively across blocks."""

    n_cuts: int
    wanted: range = range(sys.maxsize)


def cluster_embeddings(
    vectors: DataFrame, join: SubspaceJoinConfig = SubspaceJoinConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    ``n_links`` is the number of direct neighbors, ``component_id`` is the smallest id in the
    connected component, and ``kept`` flags the vector with that id. The cosine threshold is
    inclusive. An ``embedding`` matches nothing if it is null, empty or all zeros, contains a null
    or non-finite value, or has no id. Embeddings of different lengths never match. Rows are
    deduplicated by id, other columns are ignored, and empty input returns an empty result.
    """
    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    is_valid = f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    # A 128-bit digest makes hash collisions negligible, even among trillions of vectors.
    digest = (
        f"if({is_valid}, array(xxhash64(1, embedding), xxhash64(2, embedding)), NULL)"
    )
    rows = deduplicate_by_id(
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding"), "vec_id"
    )
    rows = rows.select("*", *named(digest=digest))
    grouped = rows.filter("digest IS NOT NULL").groupBy("digest", "embedding")
    distinct = materialize(
        grouped.agg(*named(node="min(vec_id)", copies="count(*)")), "vectors"
    )

    matches = _range_join(distinct.drop("digest"), join)
    nodes = distinct.selectExpr("digest", "node", "node AS first_id", "copies")
    components = assign_component_ids(
        nodes, matches.selectExpr("node AS a", "root AS b")
    )
    degrees = matches.groupBy("node").agg(*named(n_linked="sum(n_linked)"))
    assignments = components.join(degrees, "node", "left").selectExpr(
        "digest", "copies - 1 + coalesce(n_linked, 0) AS n_links", "component_id"
    )
    joined = join_lookup(
        rows.drop("embedding"), materialize(assignments, "verdicts"), ["digest"]
    )
    return joined.select(
        "vec_id",
        *named(
            n_links="coalesce(n_links, 0)",
            component_id="coalesce(component_id, vec_id)",
            kept="coalesce(component_id = vec_id, true)",
        ),
    )


def _range_join(distinct_vectors: DataFrame, join: SubspaceJoinConfig) -> DataFrame:
    """Return partial neighbor counts per ``node``, each with the ``root`` of its local component."""
    spark = distinct_vectors.sparkSession
    vectors = distinct_vectors.select("*", *named(width="size(embedding)"))
    n_values = vectors.selectExpr("sum(width)").first()[0] or 1
    n_cuts = max(0, math.ceil(math.log2(n_values / join.tile_values)))
    min_pass_size = (
        _TILES_PER_CORE * spark.sparkContext.defaultParallelism * join.tile_values
    )
    plan = _plan_passes(
        vectors, join, n_cuts, max(min_pass_size, join.copies_per_pass * n_values)
    )
    cell_ranges = plan.groupBy("pass_no").agg(
        *named(first="min(cell)", last="max(cell)")
    )
    results = [spark.range(0).selectExpr("id AS node", "id AS root", "id AS n_linked")]
    with eager_shuffle_cleanup(spark):
        for pass_no, first, last in cell_ranges.collect():
            probes = _assign_to_cells(
                vectors, vectors.columns, join, _Grid(n_cuts, range(first, last + 1))
            )
            replicated = _replicate_to_tile_pairs(
                probes, plan.filter(f"pass_no = {pass_no}")
            )
            results.append(materialize(_links(replicated, join), "vector-links"))
    return reduce(DataFrame.union, results)


def _plan_passes(
    vectors: DataFrame, join: SubspaceJoinConfig, n_cuts: int, values_per_pass: int
) -> DataFrame:
    """Return the cells of each pass, with their tile counts and the range of home tiles to process.

    A home tile is paired with itself and every later tile in its cell. This shuffles less than two
    copies of the table even for the largest cell, whose home tiles are spread over several passes.
    """
    sizes = named(
        home="count_if(at_home) * width", guests="count_if(NOT at_home) * width"
    )
    cells = (
        _assign_to_cells(vectors, ["width"], join, _Grid(n_cuts))
        .groupBy(*_CELL_KEY)
        .agg(*sizes)
    )
    tile_counts = named(
        home_tiles=f"ceil(home / {join.tile_values})",
        guest_tiles=f"ceil(guests / {join.tile_values})",
    )
    shuffle_size = (
        "ceil(home / home_tiles) * (2 * (home_tiles - host) + guest_tiles - 1) + guests"
    )
    home_tiles = (
        cells.filter("home > 0")
        .select("*", *tile_counts)
        .select("*", *named(host="explode(sequence(0L, home_tiles - 1))"))
        .select("*", *named(shuffled=shuffle_size))
    )
    order_by = ["cell", "width", "host"]
    cumulative = running_sums(
        materialize(home_tiles, "home-tiles"), order_by, {"reached": "shuffled"}
    )
    pass_no = named(pass_no=f"(reached - shuffled) DIV {values_per_pass}")
    grouped = cumulative.groupBy(*pass_no, *_CELL_KEY, "home_tiles", "guest_tiles")
    return materialize(
        grouped.agg(*named(first_host="min(host)", last_host="max(host)")), "passes"
    )


def _replicate_to_tile_pairs(probes: DataFrame, pass_plan: DataFrame) -> DataFrame:
    """Replicate each vector to every (``host``, ``guest``) tile pair that includes its tile."""
    node_hash = "xxhash64(node)"
    tile = f"if(at_home, pmod({node_hash}, home_tiles), home_tiles + pmod({node_hash}, guest_tiles))"
    last_paired_tile = "if(own <= last_host, home_tiles + guest_tiles - 1, last_host)"
    pair_cols = named(
        host="least(own, met)", guest="greatest(own, met)", hosts="own <= met"
    )
    return (
        join_lookup(probes, pass_plan, _CELL_KEY, "inner")
        .select("*", *named(own=tile))
        .filter("own >= first_host")
        .select("*", *named(met=f"explode(sequence(first_host, {last_paired_tile}))"))
        .select(*_CELL_KEY, "node", "copies", "embedding", *pair_cols)
    )


def _links(meetings: DataFrame, join: SubspaceJoinConfig) -> DataFrame:
    def join_tile_pair(rows: pa.Table) -> pa.Table:
        return _link_tiles(rows, join)

    tile_pairs = meetings.groupBy(*_CELL_KEY, "host", "guest")
    return tile_pairs.applyInArrow(
        join_tile_pair, "node bigint, root bigint, n_linked bigint"
    )


def _assign_to_cells(
    vectors: DataFrame, keep_cols: list[str], join: SubspaceJoinConfig, grid: _Grid
) -> DataFrame:
    """Emit a row for each of a vector's home and probe cells that falls in ``grid.wanted``."""
    chunk_size = max(1, _PROBE_BATCH_SIZE // min(2**grid.n_cuts, len(grid.wanted)))
    target_blocks = slice(
        grid.wanted[0] >> grid.n_cuts, (grid.wanted[-1] >> grid.n_cuts) + 1
    )

    def assign_batches(batches: Batches) -> Batches:
        for batch in batches:
            for width in pc.unique(batch["width"]).to_pylist():
                same_width = batch.filter(pc.equal(batch["width"], width))
                normalized = _l2_normalize(
                    _to_scaled_matrix(same_width["embedding"], width)
                )
                rotation = join.rotation(width)
                for block, (dims, budget) in list(enumerate(join.blocks(width)))[
                    target_blocks
                ]:
                    points = normalized @ rotation[:, dims]
                    for offset in range(0, len(same_width), chunk_size):
                        chunk = points[offset : offset + chunk_size]
                        row, cell, is_home = _find_probe_cells(
                            chunk, block, budget, grid, width
                        )
                        cell_cols = {"block": np.full(len(row), block), "cell": cell}
                        input_cols = {
                            name: same_width[name].take(offset + row)
                            for name in keep_cols
                        }
                        yield pa.record_batch(
                            input_cols | cell_cols | {"at_home": is_home}
                        )

    fields = "".join(
        f"{name} {dtype}, " for name, dtype in vectors.select(*keep_cols).dtypes
    )
    return vectors.mapInArrow(
        assign_batches, f"{fields}block bigint, cell bigint, at_home boolean"
    )


def _find_probe_cells(
    points: np.ndarray, block: int, budget: float, grid: _Grid, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each point's home cell and later cells within the budget, so pairs are compared once."""
    row = np.arange(len(points))
    sq_dist = np.zeros(len(points))
    home_cell = cell = np.full(len(points), block, np.int64)
    distribution = NormalDist(sigma=width**-0.5)
    cells_per_bin = 2**grid.n_cuts
    for axis, values in enumerate(points.T[: grid.n_cuts]):
        n_bins = 2 ** len(range(axis, grid.n_cuts, points.shape[1]))
        cells_per_bin //= n_bins
        bin_edges = [distribution.inv_cdf(k / n_bins) for k in range(1, n_bins)]
        nearest = np.clip(values[:, None], [-np.inf, *bin_edges], [*bin_edges, np.inf])
        child_sq_dist = sq_dist[:, None] + ((nearest - values[:, None]) ** 2)[row]
        children = cell[:, None] * n_bins + np.arange(n_bins)
        first = grid.wanted[0] // cells_per_bin
        last = grid.wanted[-1] // cells_per_bin
        selected = np.nonzero(
            (child_sq_dist <= budget + _DOUBLE_SLACK)
            & (first <= children)
            & (children <= last)
        )
        row = row[selected[0]]
        cell = children[selected]
        sq_dist = child_sq_dist[selected]
        home_cell = home_cell * n_bins + np.searchsorted(bin_edges, values)
    mask = cell >= home_cell[row]
    return row[mask], cell[mask], (cell == home_cell[row])[mask]


def _link_tiles(rows: pa.Table, join: SubspaceJoinConfig) -> pa.Table:
    """Join a tile pair, counting each match only in the first block where it is within budget."""
    width = rows["width"][0].as_py()
    block = rows["block"][0].as_py()
    nodes, copies, is_host = (
        rows[name].to_numpy() for name in ("node", "copies", "hosts")
    )
    vectors = _to_scaled_matrix(rows["embedding"].combine_chunks(), width)
    sq_norms = np.vecdot(vectors, vectors)
    blocks = join.blocks(width)[: block + 1]
    rotated = _l2_normalize(vectors) @ join.rotation(width)
    subspaces = [
        (np.ascontiguousarray(rotated[:, dims]), budget) for dims, budget in blocks
    ]
    roots = np.arange(len(rows))
    degrees = np.zeros(len(rows), np.int64)
    for left, right in _find_candidate_pairs(*subspaces[-1], is_host):
        for block_idx, (points, budget) in enumerate(subspaces):
            diff = points[left] - points[right]
            mask = (np.vecdot(diff, diff) <= budget) == (block_idx == block)
            left, right = left[mask], right[mask]
        cosines = np.vecdot(vectors[left], vectors[right]) / np.sqrt(
            sq_norms[left] * sq_norms[right]
        )
        left = left[cosines >= join.min_cosine]
        right = right[cosines >= join.min_cosine]
        np.add.at(degrees, np.append(left, right), copies[np.append(right, left)])
        union_components(roots, left, right)
    result = pa.table({"node": nodes, "root": nodes[roots], "n_linked": degrees})
    return result.filter(degrees > 0)


def _find_candidate_pairs(
    points: np.ndarray, budget: float, hosts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs between the host and guest tiles, or self-join a lone host tile.

    Host points are split into small bounding boxes, each compared only with points within budget.
    """
    sq_norms = np.vecdot(points, points)
    ones = np.ones(len(points))
    limit = budget + _FLOAT_SLACK
    is_self_join = hosts.all()
    boxes = list(_split_into_boxes(points, np.flatnonzero(hosts)))
    probe_indices = np.concatenate(boxes) if is_self_join else np.flatnonzero(~hosts)
    probe_coords = np.ascontiguousarray(points[probe_indices].T, np.float32)
    # The product of these two matrices gives the pairwise squared distances.
    left_matrix = np.column_stack([points, sq_norms, ones]).astype(np.float32)
    right_matrix = np.column_stack([-2 * points, ones, sq_norms])[probe_indices].astype(
        np.float32
    )
    n_processed = 0
    for box in boxes:
        rows = left_matrix[box]
        remaining = probe_coords[:, n_processed:]
        low = rows[:, :-2].min(axis=0)[:, None]
        high = rows[:, :-2].max(axis=0)[:, None]
        diff = remaining - np.clip(remaining, low, high)
        candidates = n_processed + np.flatnonzero(
            np.einsum("ij,ij->j", diff, diff) <= limit
        )
        for start in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
            batch = candidates[start : start + _CANDIDATE_BATCH_SIZE]
            i, j = np.divmod(
                np.flatnonzero(rows @ right_matrix[batch].T <= limit), len(batch)
            )
            if is_self_join:
                upper_triangle = n_processed + i < batch[j]
                i, j = i[upper_triangle], j[upper_triangle]
            left, right = box[i], probe_indices[batch[j]]
            for offset in range(0, len(left), _PAIR_BATCH_SIZE):
                yield left[offset : offset + _PAIR_BATCH_SIZE], right[
                    offset : offset + _PAIR_BATCH_SIZE
                ]
        if is_self_join:
            n_processed += len(box)


def _split_into_boxes(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Recursively bisect ``rows`` along the highest-variance axis until each part fits in a box."""
    if len(rows) <= _POINTS_PER_BOX:
        yield rows
        return
    subset = points[rows]
    order = np.argpartition(subset[:, subset.var(axis=0).argmax()], len(rows) // 2)
    for half in np.array_split(rows[order], 2):
        yield from _split_into_boxes(points, half)


def _to_scaled_matrix(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two so squares cannot overflow."""
    vectors = embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, width)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
