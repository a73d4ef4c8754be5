"""Incremental updates to persisted tables. Every job in this package is safe to rerun."""

from cellwave.plans.maintenance.history import history_roll_forward
from cellwave.plans.maintenance.revisions import revision_refresh, revision_upsert
from cellwave.plans.maintenance.waves import wave_backfill

__all__ = [
    "history_roll_forward",
    "revision_refresh",
    "revision_upsert",
    "wave_backfill",
]
