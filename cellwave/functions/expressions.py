"""Helpers for safely embedding identifiers and literals in Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, allowing spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str | None) -> str:
    """Build a SQL string literal, escaped to prevent Spark's ``${...}`` variable substitution."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        + "'"
    )


def text_array(values: Iterable[str | None]) -> str:
    """Build an ``ARRAY<STRING>`` literal from ``values``."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def record(fields: Mapping[str, str]) -> str:
    """Build a ``named_struct`` from a mapping of field names to SQL expressions."""
    pairs = ", ".join(f"{literal(name)}, {expr}" for name, expr in fields.items())
    return f"named_struct({pairs})"


def named(
    columns: Mapping[str, str] | None = None, /, **extra_columns: str
) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from names mapped to SQL expressions."""
    expressions = {**(columns or {}), **extra_columns}
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items()]
