"""Mix corpus sources to target weights using hierarchical token budgets.

The tree has one level per grouping, typically domain, language and source. A node's budget never
exceeds its capacity, which is ``max_epochs`` times the token count of its leaves. Any excess is
redistributed to its siblings in proportion to their weights, and moves to other branches only when
all siblings are at capacity. Each leaf then samples a prefix of its documents, which are reshuffled
every epoch. Implemented entirely with built-in Spark SQL functions.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from cellwave.functions import literal, named
from cellwave.llm.rows import WORDS_EXPR, deduplicate_by_id, pack_rows, unpack_rows
from cellwave.operators.joins import join_lookup, join_on
from cellwave.operators.running import running_sums
from cellwave.workspace import materialize

_SAMPLEABLE_FILTER = "doc_id IS NOT NULL AND n_tokens > 0"


@dataclass(frozen=True)
class MixtureLevel:
    """A level of the tree: a SQL expression that maps each document to a node, plus node weights.

    Weights are relative among siblings that have data. Unlisted nodes, including null, use
    ``default_weight``. A weight of 0 excludes the node.
    """

    name: str
    node: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < 1e100
            for weight in (self.default_weight, *self.weights.values())
        ):
            raise ValueError(
                f"the weights of {self.name} must be finite and not negative"
            )


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling settings. ``total_tokens`` is the overall budget and defaults to the corpus size.

    ``tokens`` is a SQL expression for a document's token count and defaults to its word count.
    """

    levels: tuple[MixtureLevel, ...]
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0
    tokens: str = f"size({WORDS_EXPR})"

    def __post_init__(self):
        if not self.levels or self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "a mixture needs a level, an epoch and a budget that is not negative"
            )

    @property
    def path(self) -> list[str]:
        """The internal key columns that identify a leaf, ordered from the root down."""
        return [f"node_{depth}" for depth in range(len(self.levels))]


def lookup_expr(key_expr: str, mapping: Mapping[str, str], default: str) -> str:
    """Build a SQL expression that looks up ``key_expr`` in a mapping of keys to expressions."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {result}" for key, result in mapping.items()
    )
    return f"CASE {key_expr} {cases} ELSE {default} END" if mapping else default


def compute_leaf_budgets(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return the level columns, ``leaf_tokens`` and ``leaf_budget`` of each leaf in the mixture."""
    budgets = _compute_budgets(
        _materialize_token_counts(deduplicate_by_id(docs, "doc_id"), mixture), mixture
    )
    return budgets.select(*_alias_level_columns(mixture), "leaf_tokens", "leaf_budget")


def sample_mixture(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return one row for each time a document is sampled.

    The output has ``doc_id``, the level columns, a zero-based ``epoch``, ``lot`` (the sort key
    within a leaf and epoch), ``n_tokens`` and ``leaf_budget``. Each leaf samples the shortest
    prefix that meets its budget, so documents are never truncated. Ties on ``lot`` are broken by
    id. Null is treated as a separate node, and rows are deduplicated by id. Rows with no id or no
    tokens, such as null and empty texts, are never sampled. Other columns are ignored, and empty
    input returns an empty result.
    """
    token_counts = _materialize_token_counts(deduplicate_by_id(docs, "doc_id"), mixture)
    samples = _sample_by_quota(
        token_counts, _compute_quotas(token_counts, mixture), mixture
    )
    sample_key = named(lot=_sample_key_expr("epoch", mixture))
    return samples.select(
        "doc_id",
        *_alias_level_columns(mixture),
        "epoch",
        *sample_key,
        "n_tokens",
        "leaf_budget",
    )


def mix_documents(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return the full rows of ``docs``, once for each time ``sample_mixture`` samples them.

    Sampling depends only on a row's sample key and its leaf's quota, so no text is shuffled.
    """
    docs = deduplicate_by_id(docs, "doc_id")
    quotas = _compute_quotas(_materialize_token_counts(docs, mixture), mixture)
    return unpack_rows(
        _sample_by_quota(
            _assign_leaves(docs, mixture).filter(_SAMPLEABLE_FILTER), quotas, mixture
        )
    )


def _assign_leaves(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    node_exprs = {
        name: f"string({level.node})"
        for name, level in zip(mixture.path, mixture.levels)
    }
    return pack_rows(
        docs, doc_id="doc_id", n_tokens=f"bigint({mixture.tokens})", **node_exprs
    )


def _materialize_token_counts(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    return materialize(_assign_leaves(docs, mixture).drop("row"), "sizes").filter(
        _SAMPLEABLE_FILTER
    )


def _compute_quotas(token_counts: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Compute each leaf's ``whole_epochs`` and the ``last_draw`` cutoff of its partial epoch."""
    budgets = _compute_budgets(token_counts, mixture)
    budgets = budgets.select(
        "*", *named(whole_epochs="int(leaf_budget DIV leaf_tokens)")
    )
    joined = join_lookup(token_counts, budgets, mixture.path, "inner", match_nulls=True)
    keyed = joined.select("*", *named(lot=_sample_key_expr("whole_epochs", mixture)))
    cumulative = running_sums(
        keyed, ["lot", "doc_id"], {"reached": "n_tokens"}, mixture.path
    )
    is_sampled = "reached - n_tokens < leaf_budget % leaf_tokens"
    cutoff = named(last_draw=f"max(struct(lot, doc_id)) FILTER (WHERE {is_sampled})")
    leaves = cumulative.groupBy(*mixture.path, "leaf_budget", "whole_epochs")
    return materialize(leaves.agg(*cutoff), "quotas")


def _sample_by_quota(
    leaf_docs: DataFrame, quotas: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    in_partial_epoch = f"(struct({_sample_key_expr('whole_epochs', mixture)} AS lot, doc_id) <= last_draw) IS TRUE"
    epochs = (
        f"slice(sequence(0, whole_epochs), 1, whole_epochs + int({in_partial_epoch}))"
    )
    joined = join_lookup(leaf_docs, quotas, mixture.path, "inner", match_nulls=True)
    return joined.selectExpr("*", f"explode({epochs}) AS epoch")


def _compute_budgets(token_counts: DataFrame, mixture: MixtureConfig) -> DataFrame:
    path = mixture.path
    leaves = materialize(
        token_counts.groupBy(*path).agg(*named(leaf_tokens="sum(n_tokens)")), "leaves"
    )
    total_tokens = mixture.total_tokens
    if total_tokens is None:
        total_tokens = leaves.selectExpr("coalesce(sum(leaf_tokens), 0)").first()[0]
    weights = [
        _weight_expr(node_col, level) for node_col, level in zip(path, mixture.levels)
    ]
    active_leaves = leaves.filter(" AND ".join(f"{weight} > 0" for weight in weights))

    parents = None
    for depth, weight in enumerate(weights):
        parent_keys = path[:depth]
        node_keys = path[: depth + 1]
        aggs = named(
            tokens="sum(leaf_tokens)",
            capacity=f"sum(leaf_tokens) * {mixture.max_epochs}",
        )
        nodes = (
            active_leaves.groupBy(*node_keys)
            .agg(*aggs)
            .select("*", *named(weight=weight))
        )
        if parent_keys:
            nodes = join_on(
                nodes, parents.drop("tokens"), parent_keys, match_nulls=True
            )
        else:
            nodes = nodes.select("*", *named(budget=f"{total_tokens}L"))
        parents = _allocate_child_budgets(nodes, parent_keys, node_keys[-1])
    budgets = parents.selectExpr(
        *path, "tokens AS leaf_tokens", "budget AS leaf_budget"
    )
    return materialize(budgets, "budgets")


def _allocate_child_budgets(
    nodes: DataFrame, parent_keys: list[str], node_col: str
) -> DataFrame:
    """Split each parent's ``budget`` among its children using weighted water-filling.

    Siblings saturate in order of capacity per unit weight. Assuming the first k are saturated gives
    a candidate water level for the rest, and the true level is the maximum over all k. Shares are
    rounded cumulatively so that no tokens are lost. These windows run over tree nodes, not
    documents.
    """
    siblings = f"PARTITION BY {', '.join([*parent_keys, 'budget'])}"
    window_prefix = f"{siblings} ORDER BY capacity / weight, {node_col} ROWS BETWEEN"
    preceding = f"{window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING"
    remaining_budget = f"budget - coalesce(sum(capacity) OVER ({preceding}), 0)"
    remaining_weight = (
        f"sum(weight) OVER ({window_prefix} CURRENT ROW AND UNBOUNDED FOLLOWING)"
    )
    rounded_share = "bigint(round(given + share) - round(given))"
    return (
        nodes.select("*", *named(level=f"({remaining_budget}) / {remaining_weight}"))
        .select(
            "*", *named(share=f"least(capacity, weight * max(level) OVER ({siblings}))")
        )
        .select("*", *named(given=f"coalesce(sum(share) OVER ({preceding}), 0)"))
        .select(*parent_keys, node_col, "tokens", *named(budget=rounded_share))
    )


def _weight_expr(node_col: str, level: MixtureLevel) -> str:
    weights = {name: f"{weight}D" for name, weight in level.weights.items()}
    return lookup_expr(node_col, weights, f"{level.default_weight}D")


def _sample_key_expr(epoch: str, mixture: MixtureConfig) -> str:
    return f"xxhash64({mixture.seed}L, {epoch}, doc_id)"


def _alias_level_columns(mixture: MixtureConfig) -> list[Column]:
    return named(
        {level.name: node_col for level, node_col in zip(mixture.levels, mixture.path)}
    )
