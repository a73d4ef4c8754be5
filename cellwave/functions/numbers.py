"""Numeric SQL expressions. NaN and infinite values are always treated as missing."""

from cellwave.functions.expressions import literal

_DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def is_finite(value: str) -> str:
    """Check that ``value`` is finite. Spark orders NaN above infinity, so one test covers both."""
    return f"(abs({value}) < double('Infinity'))"


def is_positive(value: str) -> str:
    """Check that ``value`` is finite and greater than zero."""
    return f"({value} > 0 AND {is_finite(value)})"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def or_zero(value: str) -> str:
    """Replace null, NaN and infinite values with 0."""
    return f"if({is_finite(value)}, {value}, 0)"


def round_half_even(value: str) -> str:
    """Round to the nearest integer, with ties to even. Adding 0 normalizes -0.0 to 0.0."""
    return f"(rint({value}) + 0D)"


def parse_number(text: str) -> str:
    """Parse ``text`` as a finite decimal number; null if it is invalid.

    A plain cast would also accept ``1d``, ``0x1p3`` and ``Infinity``. Most numbers in a file are
    0/1 flags, so these take a fast path that skips the regex and the cast.
    """
    cast_expr = finite(f"try_cast({text} AS DOUBLE)")
    return f"""CASE WHEN {text} IN ('1', '1.0') THEN 1D
                    WHEN {text} IN ('0', '0.0') THEN 0D
                    WHEN {text} RLIKE {literal(_DECIMAL_PATTERN)} THEN {cast_expr} END"""


def growth_ratio(value: str, base: str) -> str:
    """Compute the relative change from ``base`` to ``value``; null if ``base`` is 0."""
    return f"(try_divide({value}, {base}) - 1)"


def percent_difference(earlier: str, later: str) -> str:
    """Compute the dashboard's percent difference (negative for growth); null if ``later`` is 0."""
    return f"({growth_ratio(earlier, later)} * 100)"


def percent_of(part: str, total: str) -> str:
    """Compute ``part`` as a percentage of ``total``; null if ``total`` is 0."""
    return f"(try_divide({part}, {total}) * 100)"


# An estimate's contribution to any total: its universe rounded to whole outlets, or 0 if missing.
AMOUNT = round_half_even(or_zero("universe"))
