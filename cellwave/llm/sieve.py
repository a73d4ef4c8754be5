"""Bitmap prefiltering for sparse lookup joins, to avoid shuffling documents that cannot match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cellwave.functions import named
from cellwave.operators.joins import join_lookup
from cellwave.operators.reshape import union_by_name
from cellwave.operators.sizing import is_small
from cellwave.workspace import materialize

_BITS_PER_ID = 32
# Caps the broadcast bitmap at 64 MB. Additional ids only raise the false positive rate.
MAX_BITS = 2**29


def sieve(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into candidates whose ``doc_id`` may be in ``ids``, and definite non-matches.

    The ids are hashed into a bitmap (a single-hash Bloom filter). If it would be nearly saturated,
    it is skipped and every document is a candidate.
    """
    if (n_ids := ids.count()) > MAX_BITS:
        return docs, docs.limit(0)
    bit_index = (
        f"pmod(xxhash64(string(doc_id)), {min(n_ids * _BITS_PER_ID + 1, MAX_BITS)}) + 1"
    )
    bit_cols = named(
        sieve_part=f"bitmap_bucket_number({bit_index})",
        bit=f"bitmap_bit_position({bit_index})",
    )
    by_bucket = ids.select(*bit_cols).repartition("sieve_part").groupBy("sieve_part")
    bitmap = materialize(
        by_bucket.agg(*named(bits="bitmap_construct_agg(bit)")), "sieve"
    )
    joined = docs.select("*", *bit_cols).join(broadcast(bitmap), "sieve_part", "left")
    byte_expr = "int(conv(hex(substring(bits, int(bit DIV 8) + 1, 1)), 16, 10))"
    is_set = expr(f"getbit({byte_expr}, int(bit % 8)) <=> 1")
    return joined.filter(is_set).select(docs.columns), joined.filter(~is_set).select(
        docs.columns
    )


def join_sparse_lookup(
    docs: DataFrame, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Left, inner or anti join on ``doc_id`` to a materialized lookup that few documents match."""
    if is_small(lookup):
        return join_lookup(docs, lookup, ["doc_id"], how)
    candidates, unmatched = sieve(docs, lookup)
    joined = join_lookup(candidates, lookup, ["doc_id"], how)
    return joined if how == "inner" else union_by_name(joined, unmatched)
