"""Scalar business rules as Spark SQL expressions.

Each function takes and returns SQL strings, so the expressions compose, work inside lambdas, and
need only one JVM call regardless of how many measure columns a table has. Escape column names
that come from the data with ``quoted`` and string values with ``literal``.
"""

from cellwave.functions.expressions import literal, named, quoted, record, text_array
from cellwave.functions.numbers import (
    AMOUNT,
    finite,
    growth_ratio,
    is_finite,
    is_positive,
    or_zero,
    parse_number,
    percent_difference,
    percent_of,
    round_half_even,
)
from cellwave.functions.text import compose_key, label_or_zero, split_prefix, strip_text

__all__ = [
    "AMOUNT",
    "compose_key",
    "finite",
    "growth_ratio",
    "is_finite",
    "is_positive",
    "label_or_zero",
    "literal",
    "named",
    "or_zero",
    "parse_number",
    "percent_difference",
    "percent_of",
    "quoted",
    "record",
    "round_half_even",
    "split_prefix",
    "strip_text",
    "text_array",
]
