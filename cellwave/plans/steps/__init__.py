"""Individual steps of the dashboard job, each runnable on its own against the full tables.

Use them to inspect a stage's intermediate output when a published value looks wrong.
"""

from cellwave.plans.steps import columns, figures, outputs, values

__all__ = ["columns", "figures", "outputs", "values"]
