"""Build and publish the cell summary and four dashboard tables for one country."""

from cellwave.plans.dashboard.country_file import (
    CountryFile,
    refresh_from_file,
    refresh_from_file_and_workbook,
)
from cellwave.plans.dashboard.details import cell_deltas, comparison_grid
from cellwave.plans.dashboard.export import export_dashboard, ordered_export
from cellwave.plans.dashboard.refresh import (
    cell_long,
    contributions,
    dashboard_refresh,
    refresh_dashboard,
    region_table,
    wave_deltas,
)
from cellwave.plans.dashboard.restatement import dashboard_restatement
from cellwave.plans.dashboard.summary import (
    cell_summary,
    extend_catalog,
    handler_totals,
    map_codes,
    sheet_cell_summary,
)
from cellwave.plans.dashboard.tables import Dashboard

__all__ = [
    "CountryFile",
    "Dashboard",
    "cell_deltas",
    "cell_long",
    "cell_summary",
    "comparison_grid",
    "contributions",
    "dashboard_refresh",
    "dashboard_restatement",
    "export_dashboard",
    "extend_catalog",
    "handler_totals",
    "map_codes",
    "ordered_export",
    "refresh_dashboard",
    "refresh_from_file",
    "refresh_from_file_and_workbook",
    "region_table",
    "sheet_cell_summary",
    "wave_deltas",
]
