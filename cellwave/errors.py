"""Input validation errors that data providers can act on."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when an input is invalid; the message says what to fix."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], input_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``InputError`` listing every missing required column."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise InputError(
            f"{input_name} lacks required columns: {', '.join(missing_columns)}"
        )
    return df
