"""Reproducible statistical models for imputing, smoothing and clustering the estimates."""

from cellwave.plans.models.bootstrap import bootstrap_handler_share
from cellwave.plans.models.completion import completed_cell_totals
from cellwave.plans.models.handler_flags import handler_flag_model
from cellwave.plans.models.imputation import universe_imputation
from cellwave.plans.models.raking import rake_cells
from cellwave.plans.models.segments import region_segments
from cellwave.plans.models.small_areas import small_area_estimates
from cellwave.plans.models.trends import (
    forecast_surprises,
    history_gap_fill,
    next_cycle_forecast,
)

__all__ = [
    "bootstrap_handler_share",
    "completed_cell_totals",
    "forecast_surprises",
    "handler_flag_model",
    "history_gap_fill",
    "next_cycle_forecast",
    "rake_cells",
    "region_segments",
    "small_area_estimates",
    "universe_imputation",
]
