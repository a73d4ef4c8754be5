"""Streaming jobs that update tables incrementally as a cycle's deliveries arrive.

Each named query processes all available data, stops, and returns the stored result. Given a
``Pace`` with an interval, it keeps running instead. Checkpoints are stored in the destination, so
a restarted query resumes without losing or duplicating rows.

Deliveries can arrive weeks late and must still be counted, so no job sets a watermark. State is
bounded by the cycle instead: each cycle uses a separate destination.
"""

from cellwave.streaming.distinct import stream_distinct_estimates
from cellwave.streaming.fieldwork import stream_fieldwork_progress
from cellwave.streaming.files import stream_file_ingest
from cellwave.streaming.revisions import stream_revisions
from cellwave.streaming.runner import Pace
from cellwave.streaming.totals import stream_cell_totals, stream_dashboard

__all__ = [
    "Pace",
    "stream_cell_totals",
    "stream_dashboard",
    "stream_distinct_estimates",
    "stream_fieldwork_progress",
    "stream_file_ingest",
    "stream_revisions",
]
