"""Ingest raw inputs into typed tables. Unreadable inputs are reported without failing the job."""

from cellwave.plans.ingest.estimates import promote_header, scan_csv
from cellwave.plans.ingest.rejects import rejected_inputs
from cellwave.plans.ingest.workbooks import (
    read_summary_sheets,
    scan_workbooks,
    split_map_sheets,
)

__all__ = [
    "promote_header",
    "read_summary_sheets",
    "rejected_inputs",
    "scan_csv",
    "scan_workbooks",
    "split_map_sheets",
]
