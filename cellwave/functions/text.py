"""SQL string expressions for codes, labels and headers."""

from cellwave.functions.expressions import literal

_TRIM_PATTERN = r"(?U)^\s++|(?<!\s)\s++\z"


def strip_text(text: str) -> str:
    """Strip surrounding whitespace. Unlike ``trim``, this includes tabs and non-breaking spaces."""
    return f"regexp_replace({text}, {literal(_TRIM_PATTERN)}, '')"


def split_prefix(text: str, separator: str = "-") -> str:
    """Extract the substring before the first ``separator``, or all of ``text`` if there is none."""
    return f"substring_index(CAST({text} AS STRING), {literal(separator)}, 1)"


def compose_key(*labels: str, separator: str = " ") -> str:
    """Concatenate ``labels`` into a composite key; null if any label is null."""
    return "concat(" + f", {literal(separator)}, ".join(labels) + ")"


def label_or_zero(label: str) -> str:
    """Replace a null ``label`` with the string '0', the dashboard's missing-label placeholder."""
    return f"coalesce({label}, '0')"
