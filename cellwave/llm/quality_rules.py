"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Every rule has a grid of cutoffs from lenient to strict, indexed by ``rung``. For each stratum and
rung, an exact binomial test on the documents labelled good checks the null hypothesis that the
rejection rate exceeds the allowed risk. Rungs are tested in a fixed sequence, with a Bonferroni
correction across strata (Angelopoulos et al., "Learn then Test", 2021). The grids are fixed in
advance, so all labels serve as the holdout set. Only built-in Spark SQL functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cellwave.functions import literal, named, quoted, record
from cellwave.llm.rows import WORDS_EXPR, pack_rows, unpack_rows
from cellwave.llm.sieve import sieve
from cellwave.operators.joins import join_lookup
from cellwave.workspace import materialize

TEXT_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_BASE_FAILED_EXPR = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text whose ``signal``, a SQL expression over the counts, is beyond the cutoff.

    Cutoffs are spaced geometrically from ``lenient`` to ``strict``, so both must be positive. High
    values are rejected if ``lenient`` is greater than ``strict``, and low values otherwise.
    """

    name: str
    signal: str
    lenient: float
    strict: float

    def __post_init__(self):
        if min(self.lenient, self.strict) <= 0 or self.lenient == self.strict:
            raise ValueError(f"{self.name} needs two different positive cutoffs")


RULES = (
    QualityRule("many_symbols", "try_divide(n_symbols, n_words)", 2.0, 0.1),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 40.0, 10.0),
    QualityRule("short_words", "try_divide(word_chars, n_words)", 1.5, 3.0),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.4),
    QualityRule("many_capitals", "try_divide(n_capitals, word_chars)", 0.9, 0.3),
)


@dataclass(frozen=True)
class RiskControl:
    """Bounds each stratum's false rejection rate at ``risk`` with probability ``confidence``.

    The bound holds for all strata simultaneously and covers the documents that pass the base rules,
    provided the labelled documents are a random sample of them.
    """

    risk: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    rules: tuple[QualityRule, ...] = RULES
    rungs: int = 50

    def __post_init__(self):
        if not (
            0 < self.risk < 1
            and 0.5 < self.confidence < 1
            and self.rules
            and self.rungs > 0
        ):
            raise ValueError(
                "needs a rule, a rung, a risk in (0, 1) and a confidence in (0.5, 1)"
            )


def evaluate_documents(
    docs: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Return each row's text counts, ``base_failed``, ``kept``, ``stratum`` and ``broken_rules``.

    The base rules reject texts with fewer than 10 words or over 20% of words in repeated n-grams;
    null and empty texts have no words. Long texts are not truncated. Null is a separate stratum.
    If a stratum has too few good labels for any guarantee, only the base rules apply. A document
    is good if all its non-null labels are 1. Duplicate rows are all returned but count once for
    calibration, and a value equal to a cutoff passes. Other columns are ignored, and empty input
    returns an empty result.
    """
    counts = _materialize_counts(_select_text_and_stratum(docs, control))
    good_counts = join_lookup(counts, _get_good_doc_ids(labels), ["doc_id"], "inner")
    evaluated = with_verdict(counts, calibrate(good_counts, control), control)
    return evaluated.select(
        "doc_id", *TEXT_COUNT_COLUMNS, "base_failed", "kept", "stratum", "broken_rules"
    )


def fit_cutoffs(
    docs: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Run ``calibrate`` on a corpus, computing counts without shuffling the labelled texts."""
    good_ids = _get_good_doc_ids(labels)
    candidates, _ = sieve(_select_text_and_stratum(docs, control), good_ids)
    return calibrate(
        join_lookup(_materialize_counts(candidates), good_ids, ["doc_id"], "inner"),
        control,
    )


def drop_rejected(
    docs: DataFrame, cutoffs: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` keeps under ``cutoffs``, with all columns."""
    packed = pack_rows(docs, text="text", stratum=quoted(control.stratum))
    return unpack_rows(
        with_verdict(with_text_counts(packed), cutoffs, control).filter("kept")
    )


def with_text_counts(texts: DataFrame) -> DataFrame:
    """Add ``base_failed`` and the text counts used by the rules, all computed row by row."""
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(text, {literal(_SYMBOL_PATTERN)})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_expr("words"),
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(text, '\\p{Lu}')",
    }
    fields = record(
        {name: f"bigint(coalesce({expr}, 0))" for name, expr in count_exprs.items()}
    )
    lines_expr = r"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE '\\S')"
    # Wrap the counts in a generator so they are evaluated once, even if later filters reuse them.
    inline_expr = f"inline(array({_let_expr('words', WORDS_EXPR, _let_expr('lines', lines_expr, fields))}))"
    return texts.selectExpr("*", inline_expr).select(
        "*", *named(base_failed=_BASE_FAILED_EXPR)
    )


def calibrate(
    good_counts: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Choose each ``stratum``'s cutoffs from the text counts of its good documents.

    Returns ``n_good``, the number of false rejections the bound allows (``n_allowed``), the
    strictest ``rung`` within that limit, and one cutoff column named after each rule. The rung
    and the cutoffs are null if the bound cannot be established even for the most lenient rung.
    """
    grid = f"sequence(0, {control.rungs})"
    is_rejected = " OR ".join(
        _violation_expr(rule, _cutoff_expr(rule, control)) for rule in control.rules
    )
    first_rejecting = (
        f"coalesce(get(filter({grid}, rung -> {is_rejected}), 0), {control.rungs + 1})"
    )
    by_document = good_counts.filter("NOT base_failed").groupBy("stratum", "doc_id")
    by_rung = by_document.agg(*named(since=f"min({first_rejecting})")).groupBy(
        "stratum", "since"
    )
    by_stratum = by_rung.count().groupBy("stratum")
    strata = materialize(
        by_stratum.agg(
            *named(n_good="sum(count)", tallies="collect_list(struct(since, count))")
        ),
        "strata",
    )
    alpha = (1 - control.confidence) / max(1, strata.count())
    n_rejected = "aggregate(tallies, 0L, (n, tally) -> n + if(tally.since <= rung, tally.count, 0))"
    strictest = f"array_max(filter({grid}, rung -> {n_rejected} <= n_allowed))"
    n_allowed = allowed_rejections_expr("n_good", control.risk, alpha)
    calibrated = strata.selectExpr(
        "*", f"explode(array({n_allowed})) AS n_allowed"
    ).selectExpr("stratum", "n_good", "n_allowed", f"{strictest} AS rung")
    cutoffs = named({rule.name: _cutoff_expr(rule, control) for rule in control.rules})
    return materialize(calibrated.select("*", *cutoffs), "cutoffs")


def allowed_rejections_expr(n: str, risk: float, alpha: float) -> str:
    """Build SQL for the largest ``k`` with P(Binomial(n, risk) <= k) <= alpha, or -1 if none.

    Requires ``alpha`` below 0.5. Tail terms are summed in log space to avoid underflow.
    """
    log_pmf_zero = f"{n} * log1p(-{risk}D)"
    log_pmf_next = f"so_far.term + ln(({n} - k) / (k + 1) * {risk / (1 - risk)}D)"
    next_state = {
        "term": log_pmf_next,
        "tail": f"so_far.tail + log1p(exp({log_pmf_next} - so_far.tail))",
        "allowed": f"if(so_far.tail <= ln({alpha}D), k, so_far.allowed)",
    }
    initial_state = record(
        {"term": log_pmf_zero, "tail": log_pmf_zero, "allowed": "-1L"}
    )
    counts = f"sequence(0L, floor({n} * {risk}D))"
    return f"aggregate({counts}, {initial_state}, (so_far, k) -> {record(next_state)}).allowed"


def with_verdict(
    counts: DataFrame, cutoffs: DataFrame, control: RiskControl
) -> DataFrame:
    """Add ``broken_rules`` and ``kept`` using the cutoffs for each row's ``stratum``."""
    limits = record({rule.name: quoted(rule.name) for rule in control.rules})
    violations = ", ".join(
        f"if({_violation_expr(rule, f'limits.{quoted(rule.name)}')}, {literal(rule.name)}, NULL)"
        for rule in control.rules
    )
    lookup = cutoffs.select("stratum", *named(limits=limits))
    return (
        join_lookup(counts, lookup, ["stratum"], match_nulls=True)
        .select(
            *counts.columns, *named(broken_rules=f"array_compact(array({violations}))")
        )
        .select("*", *named(kept="NOT base_failed AND size(broken_rules) = 0"))
    )


def _select_text_and_stratum(docs: DataFrame, control: RiskControl) -> DataFrame:
    return docs.select("doc_id", "text", *named(stratum=quoted(control.stratum)))


def _materialize_counts(texts: DataFrame) -> DataFrame:
    return materialize(with_text_counts(texts).drop("text"), "text-counts")


def _get_good_doc_ids(labels: DataFrame) -> DataFrame:
    doc_labels = labels.groupBy("doc_id").agg(*named(good="bool_and(quality = 1)"))
    return materialize(doc_labels.filter("good").select("doc_id"), "good-labels")


def _cutoff_expr(rule: QualityRule, control: RiskControl) -> str:
    ratio = rule.strict / rule.lenient
    return f"round({rule.lenient}D * pow({ratio}D, rung / {control.rungs}), 9)"


def _violation_expr(rule: QualityRule, cutoff: str) -> str:
    return f"({rule.signal}) {'>' if rule.lenient > rule.strict else '<'} {cutoff}"


def _repeated_word_count_expr(words: str) -> str:
    """Build SQL counting the words in repeated n-grams. Texts without repeats skip the sort."""
    ngram_size = _WINDOW_WORDS
    ngram = ", ".join(f"{words}[i + {offset}]" for offset in range(ngram_size))
    hashes = (
        f"transform(sequence(0, size({words}) - {ngram_size}), i -> xxhash64({ngram}))"
    )
    ranked = "sort_array(transform(windows, (hash, i) -> named_struct('hash', hash, 'at', i)))"
    is_duplicate = (
        "get(ranked, i - 1).hash = one.hash OR get(ranked, i + 1).hash = one.hash"
    )
    starts = f"sort_array(filter(ranked, (one, i) -> {is_duplicate}).at)"
    increments = (
        f"transform(starts, (at, i) -> least({ngram_size}, at - get(starts, i - 1)))"
    )
    n_covered = _let_expr(
        "starts", starts, f"aggregate({increments}, 0, (n, more) -> n + more)"
    )
    all_unique = "size(array_distinct(windows)) = size(windows)"
    count_expr = _let_expr(
        "windows",
        hashes,
        f"if({all_unique}, 0, {_let_expr('ranked', ranked, n_covered)})",
    )
    return f"if(size({words}) < {ngram_size}, 0, {count_expr})"


def _let_expr(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so it is evaluated once, even if a lambda uses it."""
    return f"transform(array({value}), {name} -> {body})[0]"
