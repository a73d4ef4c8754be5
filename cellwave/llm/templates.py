"""Main text extraction from web pages using per-host template inference.

Tokens are HTML elements and text blocks, distinguished by their structural role. Tokens with the
same occurrence count on every page of a host form an equivalence class. Large, frequent classes
that are consistently ordered and nested make up the template (Arasu and Garcia-Molina, "Extracting
structured data from web pages", 2003). The variable regions between them are slots, one of which
contains the article.

Each token's occurrence vector is aggregated into a hash, so no task has to hold all pages of a host.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cellwave.functions import literal, named
from cellwave.llm.articles import MENU_LINK_SHARE, PageLayout, Template
from cellwave.llm.batches import Batches, map_text_batches, slice_batches
from cellwave.operators.joins import join_lookup
from cellwave.workspace import materialize, release

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)"
_METRIC_COLUMNS = ("count", "chars", "link_chars", "prose")
_OCCURRENCE_SCHEMA = pa.schema(
    [
        ("host", pa.string()),
        *((name, pa.int64()) for name in ("page", "token", "parent")),
        ("kind", pa.string()),
        *((name, pa.int32()) for name in ("place", *_METRIC_COLUMNS)),
    ]
)
_TEMPLATE_PART_SCHEMA = pa.schema(
    [
        ("host", pa.string()),
        *((name, pa.int64()) for name in ("class_id", "outer_class_id", "token")),
        ("kind", pa.string()),
        ("slot_share", pa.float64()),
    ]
)
# Pages with a lower share of varying prose are near duplicates, so no template can be inferred.
_MIN_VARYING_SHARE = 0.1


@dataclass(frozen=True)
class TemplateConfig:
    """Minimum support thresholds for template inference.

    A class must occur on at least ``min_pages`` pages and ``min_share`` of its host's pages. This
    caps a template at the token count of ``1 / min_share`` average pages. Fixed text among varying
    paragraphs may repeat by chance, so it must occur on at least ``min_pages_in_slot`` pages.
    """

    min_pages: int = 3
    min_share: float = 0.2
    min_pages_in_slot: int = 8


def extract_main_text(
    pages: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each row.

    Text blocks are whitespace-normalized and separated by a blank line. The text is empty if
    ``html`` is null or the page has no article. Long pages are not truncated. If the host is null
    or has too few pages, extraction falls back to the page's own markup. Ties between slots go to
    the first. Duplicate rows are preserved. Other columns are ignored, and empty input returns an
    empty result.
    """
    by_host = infer_templates(pages, config).groupBy("host")
    templates = by_host.agg(
        *named(
            fixed="collect_list(token) FILTER (WHERE kind IN ('text', 'rotating'))",
            menus="collect_list(token) FILTER (WHERE kind = 'menu')",
            slots="collect_list(struct(token, slot_share)) FILTER (WHERE kind = 'container')",
        )
    )
    joined = join_lookup(
        _with_host(pages), materialize(templates, "templates"), ["host"]
    )
    texts = map_text_batches(
        joined, _extract_articles, "page_id bigint, url string, text string"
    )
    return texts.select("*", *named(n_chars="bigint(length(text))"))


def infer_templates(
    pages: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Infer each host's template and return one row per ``host`` and ``token``.

    Each row has the token's ``class_id``, the enclosing ``outer_class_id`` and the token's
    ``kind``. For containers, ``slot_share`` is their fraction of the host's varying prose.
    """
    pages_with_host = _with_host(pages).where("host IS NOT NULL").select("host", "html")
    tokenized = map_text_batches(
        pages_with_host, _tokenize_pages, from_arrow_schema(_OCCURRENCE_SCHEMA)
    )
    occurrences = materialize(tokenized, "occurrences")
    tokens = materialize(_find_frequent_tokens(occurrences, config), "frequent-tokens")
    classes = materialize(_check_class_order(occurrences, tokens), "classes")
    release(occurrences)

    def build_host_template(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _build_template(table.to_pylist(), config), _TEMPLATE_PART_SCHEMA
        )

    by_host = tokens.join(classes, ["host", "class_id"]).groupBy("host")
    return by_host.applyInArrow(
        build_host_template, from_arrow_schema(_TEMPLATE_PART_SCHEMA)
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host_expr = f"nullif(lower(regexp_extract(url, {literal(_HOST_PATTERN)})), '')"
    return pages.select(
        *named(
            page_id="bigint(page_id)",
            url="string(url)",
            html="binary(html)",
            host=host_expr,
        )
    )


def _find_frequent_tokens(occurrences: DataFrame, config: TemplateConfig) -> DataFrame:
    page_counts = (
        occurrences.where("parent = 0")
        .groupBy("host")
        .agg(*named(host_pages="count(*)"))
    )
    token_stats = occurrences.groupBy("host", "token", "parent", "kind").agg(
        *named(
            {name: f"sum({name})" for name in _METRIC_COLUMNS},
            pages="count(*)",
            pages_differ="min(page) < max(page)",
            class_id="xxhash64(sum(CAST(xxhash64(page, count) AS DECIMAL(28))))",
        )
    )
    repeated = materialize(token_stats.where("pages_differ"), "repeated-tokens")
    texts_by_parent = repeated.where("kind = 'text'").groupBy(
        "host", *named(token="parent")
    )
    candidates = join_lookup(
        repeated, materialize(page_counts, "hosts"), ["host"], "inner"
    )
    min_support = f"greatest({config.min_pages}, {config.min_share} * host_pages)"
    recurring = texts_by_parent.agg(*named(recurring_prose="sum(prose)"))
    return (
        candidates.where(f"pages >= {min_support}")
        .join(recurring, ["host", "token"], "left")
        .fillna(0)
    )


def _check_class_order(occurrences: DataFrame, tokens: DataFrame) -> DataFrame:
    """Flag each class as ``ordered`` if its tokens first appear in the same order on every page."""
    classes = tokens.select("host", "token", "class_id")
    positions = occurrences.select("host", "token", "page", "place")
    members = join_lookup(positions, classes, ["host", "token"], "inner")
    order_hash = "xxhash64(sort_array(collect_set(struct(place, token))).token)"
    sequences = members.groupBy("host", "class_id", "page").agg(
        *named(sequence=order_hash)
    )
    return sequences.groupBy("host", "class_id").agg(
        *named(ordered="min(sequence) = max(sequence)")
    )


def _build_template(tokens: list[dict], config: TemplateConfig) -> list[dict]:
    """Build one host's template rows from its frequent tokens."""
    tokens_by_id = {token["token"]: token for token in tokens}
    class_parents = _build_class_hierarchy(tokens_by_id)
    valid_tokens = [token for token in tokens if token["class_id"] in class_parents]
    fixed_texts = _find_fixed_texts(valid_tokens, tokens_by_id, config)

    def find_slot_id(token: dict) -> int:
        while token["kind"] != "container":
            token = tokens_by_id[token["parent"]]
        return token["token"]

    varying_prose, unique_prose = Counter(), Counter()
    for element in (token for token in tokens if token["kind"] != "text"):
        varying_prose[find_slot_id(element)] += element["prose"]
        unique_prose[find_slot_id(element)] += (
            element["prose"] - element["recurring_prose"]
        )
    total_prose = varying_prose.total()
    for text in fixed_texts:
        varying_prose[find_slot_id(text)] -= text["prose"]
    if (total_varying := varying_prose.total()) <= _MIN_VARYING_SHARE * total_prose:
        return []

    elements = [token for token in valid_tokens if token["kind"] != "text"]
    for element in elements:
        token_id = element["token"]
        chars = element["chars"]
        link_chars = element["link_chars"]
        element["slot_share"] = varying_prose[token_id] / total_varying
        has_few_non_link_chars = chars - link_chars < _MIN_VARYING_SHARE * total_varying
        if link_chars >= MENU_LINK_SHARE * chars > 0 and has_few_non_link_chars:
            element["kind"] = "heading" if element["kind"] == "heading" else "menu"
        elif (
            unique_prose[token_id] < _MIN_VARYING_SHARE * varying_prose[token_id]
            and unique_prose.total() > total_varying / 2
        ):
            element["kind"] = "rotating"
    return [
        token | {"outer_class_id": class_parents[token["class_id"]]}
        for token in elements + fixed_texts
    ]


def _find_fixed_texts(
    valid_tokens: list[dict], tokens_by_id: dict[int, dict], config: TemplateConfig
) -> list[dict]:
    """Return the boilerplate text tokens of valid classes.

    Texts that make up most, but not all, of a slot are excluded, as they suggest near duplicates.
    """
    texts_by_parent = defaultdict(list)
    fixed_texts = []
    for token in valid_tokens:
        if token["kind"] == "text":
            texts_by_parent[token["parent"]].append(token)
    for parent_id, texts in texts_by_parent.items():
        prose = sum(text["prose"] for text in texts)
        parent_prose = tokens_by_id[parent_id]["prose"]
        if prose in (0, parent_prose):
            fixed_texts += texts
        elif 2 * prose < parent_prose:
            fixed_texts += [
                text for text in texts if text["pages"] >= config.min_pages_in_slot
            ]
    return fixed_texts


def _build_class_hierarchy(tokens_by_id: dict[int, dict]) -> dict[int, int | None]:
    """Map each valid class to its parent class, or to None if it has no valid parent.

    A class is valid if it is ordered, contains markup (and so at least a start and an end tag),
    and has at most one parent class.
    """
    tokens_by_class = defaultdict(list)
    for token in tokens_by_id.values():
        tokens_by_class[token["class_id"]].append(token)

    def is_class_root(token: dict) -> bool:
        ancestor = tokens_by_id.get(token["parent"])
        while ancestor and ancestor["class_id"] != token["class_id"]:
            ancestor = tokens_by_id.get(ancestor["parent"])
        return ancestor is None

    parents, valid_ids = {}, set()
    for class_id, members in tokens_by_class.items():
        roots = [token for token in members if token["parent"] and is_class_root(token)]
        parent_class_ids = {
            tokens_by_id[token["parent"]]["class_id"] for token in roots
        }
        parents[class_id] = min(parent_class_ids, default=None)
        has_markup = any(token["kind"] != "text" for token in members)
        if members[0]["ordered"] and has_markup and len(parent_class_ids) <= 1:
            valid_ids.add(class_id)
    return {
        class_id: parents[class_id] if parents[class_id] in valid_ids else None
        for class_id in valid_ids
    }


def _parse_layout(html: bytes | None) -> PageLayout:
    return PageLayout((html or b"").decode("utf-8-sig", errors="replace"))


def _tokenize_pages(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html"):
        rows = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            tokens = _parse_layout(html).tokens()
            # Identify pages by content hash so duplicates are not mistaken for a shared template.
            page_hash = hash(
                tuple((token, *details[2:4]) for token, details in tokens.items())
            )
            rows += [
                (host, page_hash, token, *details) for token, details in tokens.items()
            ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_OCCURRENCE_SCHEMA))
        )


def _extract_articles(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html"):
        templates, texts = {}, []
        for i, host in enumerate(batch["host"].to_pylist()):
            if host not in templates:
                fixed, menus, slots = (
                    batch[name][i].as_py() or [] for name in Template._fields
                )
                slot_shares = {slot["token"]: slot["slot_share"] for slot in slots}
                templates[host] = Template(
                    frozenset(fixed), frozenset(menus), slot_shares
                )
            texts.append(
                "\n\n".join(
                    _parse_layout(batch["html"][i].as_py()).article(templates[host])
                )
            )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
