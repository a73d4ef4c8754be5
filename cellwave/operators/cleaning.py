"""DataFrame-wide cleaning of columns, headers and missing values."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame

from cellwave.functions import finite, is_positive, label_or_zero, or_zero, quoted
from cellwave.layout import get_numeric_columns


def slice_columns(
    df: DataFrame, start: int, stop: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns plus the ``[start:stop]`` slice of the remaining columns."""
    other_cols = [name for name in df.columns if name not in keep]
    return df.selectExpr(*map(quoted, [*keep, *other_cols[start:stop]]))


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from every column name."""
    names = [name.strip() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def suffix_headers(df: DataFrame, suffix: str) -> DataFrame:
    """Append ``suffix`` to every column name."""
    return df.toDF(*(name + suffix for name in df.columns))


def align_columns(
    df: DataFrame, columns: Sequence[str], missing_type: str
) -> DataFrame:
    """Select exactly ``columns``, adding any missing ones as nulls of ``missing_type``."""
    existing = set(df.columns)
    return df.selectExpr(
        *(
            (
                quoted(name)
                if name in existing
                else f"CAST(NULL AS {missing_type}) AS {quoted(name)}"
            )
            for name in columns
        )
    )


def filter_positive(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` is finite and greater than zero."""
    return df.filter(is_positive(quoted(column)))


def drop_empty_rows(df: DataFrame, ignore: Collection[str] = ("row_no",)) -> DataFrame:
    """Drop rows that are null in every column not listed in ``ignore``."""
    predicates = (
        f"{quoted(name)} IS NOT NULL" for name in df.columns if name not in ignore
    )
    return df.filter(" OR ".join(predicates))


def find_empty_columns(df: DataFrame, subset: Sequence[str]) -> list[str]:
    """Return the all-null columns in ``subset``. Runs one aggregation."""
    counts = df.selectExpr(*(f"count({quoted(name)})" for name in subset)).first()
    return [name for name, count in zip(subset, counts) if count == 0]


def drop_empty_columns(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop all-null columns, checking only ``subset`` if it is given."""
    return df.drop(*find_empty_columns(df, subset or df.columns))


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
    return _transform_columns(df, float_cols, finite)


def fill_zero(df: DataFrame) -> DataFrame:
    """Fill missing numbers with 0 and missing strings with '0', preserving column types."""
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    return _transform_columns(
        _transform_columns(df, get_numeric_columns(df), or_zero),
        string_cols,
        label_or_zero,
    )


def fill_blank(df: DataFrame) -> DataFrame:
    """Cast every column to string, with numbers as plain decimals and missing values as ''."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
    decimal_format = "'0.' || repeat('#', 340)"
    df = _transform_columns(
        null_non_finite(df),
        float_cols,
        lambda x: f"format_number(double(string({x})), {decimal_format})",
    )
    return _transform_columns(
        df, df.columns, lambda column: f"coalesce(string({column}), '')"
    )


def _transform_columns(
    df: DataFrame, columns: Collection[str], rule: Callable[[str], str]
) -> DataFrame:
    return df.selectExpr(
        *(
            (
                f"{rule(quoted(name))} AS {quoted(name)}"
                if name in columns
                else quoted(name)
            )
            for name in df.columns
        )
    )
