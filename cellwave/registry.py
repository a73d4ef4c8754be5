"""Registry of named queries: every job that needs only a Spark session and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cellwave import streaming
from cellwave.plans import (
    analysis,
    dashboard,
    ingest,
    maintenance,
    markets,
    models,
    quality,
)
from cellwave.plans.steps import columns, figures, outputs, values

_THEMES = (
    dashboard,
    ingest,
    markets,
    quality,
    maintenance,
    streaming,
    analysis,
    models,
)
_STEPS = (columns, values, figures, outputs)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_THEMES, *_STEPS)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    and not name.startswith("_")
}
