"""License detection by matching digests of canonicalized text.

Canonicalization follows the SPDX matching guidelines: case, whitespace, punctuation, list markers,
copyright lines and spelling variants are ignored, but any other change in wording prevents a
match. Implemented entirely with built-in Spark SQL functions.
"""

from pyspark.sql import DataFrame

from cellwave.functions import literal, named, text_array
from cellwave.operators.joins import join_lookup
from cellwave.workspace import materialize

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Maps each spelling variant to its canonical form.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_ALL_RIGHTS_RESERVED = "allrightsreserved"
_LINE_START_PATTERN = r"(?m)^[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_PREFIX_PATTERN = r"(?:copyright\b[\h:]*+(?:\(c\)|©|[0-9]{4}|[<\[{])|©|\(c\)\h*+(?:[0-9]{4}|copyright))"
_COPYRIGHT_LINE_PATTERN = (
    rf"{_LINE_START_PATTERN}{_COPYRIGHT_PREFIX_PATTERN}.*?(?=all\h+rights\h+reserved|$)"
)
# Match list markers anywhere in a line, because the text may have been rewrapped.
_LIST_MARKER_PATTERN = (
    r"(?<!\S)(?:[0-9]{1,2}\.(?<!version\s[0-9]\.)|\(?(?:[0-9]{1,2}|[a-z])\))(?!\S)"
)


def scan_licenses(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each document's canonical ``digest``, ``licenses``, ``category`` and ``matched``.

    ``catalog`` has a ``digest``, ``license_id`` and ``category`` for each known license text.
    ``matched`` is 'text' if the full document matches an entry, or else 'part' if a complete
    paragraph or line does, such as a notice below an article. With no match, ``matched`` and
    ``category`` are null. ``licenses`` is sorted, and ``category`` is the most restrictive among
    them; categories missing from ``CATEGORIES`` rank above all others. Null text is treated as
    empty and matches nothing, and long texts are not truncated. Rows are deduplicated by ``doc_id``
    (including null ids) and canonical text. Other columns are ignored, and empty input returns an
    empty result.
    """
    texts = _canonicalize_texts(docs.select("doc_id", "text")).selectExpr(
        "doc_id",
        "canonical",
        f"explode(array({_digest_expr('canonical')})) AS text_digest",
    )
    paragraphs = r"if(contains(canonical, '\n\n'), split(canonical, '\n\n'), array())"
    parts = rf"array_remove(concat(split(canonical, '\n'), {paragraphs}), '')"
    digests = f"array_union(array(text_digest), transform({parts}, part -> {_digest_expr('part')}))"
    segments = texts.selectExpr(
        "doc_id", "text_digest", f"explode({digests}) AS digest"
    )
    segments = segments.select(
        "doc_id",
        "text_digest",
        *named(key="unhex(digest)", is_whole="digest = text_digest"),
    )
    lookup = catalog.select(
        *named(key="unhex(digest)"), "license_id", "category"
    ).distinct()
    joined = join_lookup(segments, materialize(lookup, "licenses"), ["key"])
    rank = f"nullif(array_position({text_array(CATEGORIES)}, category), 0)"
    match_struct = f"struct(coalesce({rank}, {len(CATEGORIES) + 1}) AS place, category, license_id)"
    agg_prefix = f"collect_set({match_struct}) FILTER (WHERE license_id IS NOT NULL"
    matches = (
        joined.filter("is_whole OR license_id IS NOT NULL")
        .groupBy("doc_id", "text_digest")
        .agg(*named(whole=f"{agg_prefix} AND is_whole)", parts=f"{agg_prefix})"))
        .select("*", *named(hits="if(size(whole) > 0, whole, parts)"))
    )
    return matches.select(
        "doc_id",
        *named(
            digest="text_digest",
            licenses="sort_array(array_distinct(hits.license_id))",
            category="array_max(hits).category",
            matched="CASE WHEN size(whole) > 0 THEN 'text' WHEN size(parts) > 0 THEN 'part' END",
        ),
    )


def compute_license_digests(license_texts: DataFrame) -> DataFrame:
    """Build a catalog from ``license_id``, ``category`` and ``text`` rows, skipping blank texts."""
    canonical = _canonicalize_texts(
        license_texts.select("license_id", "category", "text")
    )
    non_blank = canonical.filter(r"canonical RLIKE '[^\n]'")
    return non_blank.select(
        *named(digest=_digest_expr("canonical")), "license_id", "category"
    )


def _canonicalize_texts(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``canonical`` (letters, digits and newlines), evaluated once per row."""
    expr = "lower(coalesce(text, ''))"
    for pattern in (_COPYRIGHT_LINE_PATTERN, _LIST_MARKER_PATTERN):
        expr = f"regexp_replace({expr}, {literal(pattern)}, '')"
    for variant, replacement in SPELLING_VARIANTS.items():
        expr = f"replace({expr}, {literal(variant)}, {literal(replacement)})"
    owner_pattern = literal(r"copyright([^\p{L}\p{N}]+)owner")
    expr = f"regexp_replace({expr}, {owner_pattern}, 'copyright$1holder')"
    expr = f"regexp_replace({expr}, {literal(r'[^\p{L}\p{N}\n]+')}, '')"
    return texts.selectExpr("*", f"explode(array({expr})) AS canonical").drop("text")


def _digest_expr(canonical: str) -> str:
    """Build the SHA-256 expression for a canonical text.

    "All rights reserved" is stripped as part of the copyright line, unless it is the entire text.
    """
    joined = rf"replace({canonical}, '\n', '')"
    stripped = f"replace({joined}, '{_ALL_RIGHTS_RESERVED}', '')"
    return f"sha2(if({joined} = '{_ALL_RIGHTS_RESERVED}', '{_ALL_RIGHTS_RESERVED}', {stripped}), 256)"
