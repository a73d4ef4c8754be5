"""Data quality checks for silent data loss, duplication and distortion."""

from cellwave.plans.quality.coverage import (
    cell_coverage,
    rounding_drift,
    universe_reconciliation,
)
from cellwave.plans.quality.estimates import (
    estimate_outliers,
    estimate_quarantine,
    repeated_estimates,
)
from cellwave.plans.quality.history import column_profile, history_checks
from cellwave.plans.quality.mapping import (
    code_suggestions,
    lookup_conflicts,
    unmapped_codes,
)

__all__ = [
    "cell_coverage",
    "code_suggestions",
    "column_profile",
    "estimate_outliers",
    "estimate_quarantine",
    "history_checks",
    "lookup_conflicts",
    "repeated_estimates",
    "rounding_drift",
    "universe_reconciliation",
    "unmapped_codes",
]
