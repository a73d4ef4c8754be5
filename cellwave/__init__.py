"""Spark jobs that build dashboard tables from retail outlet estimates for each reporting cycle."""

from cellwave.cycle import BEV, CURRENT_CYCLE, DRUG, FMCG, FOOD, TOB, Cycle, Family
from cellwave.errors import InputError

__all__ = [
    "BEV",
    "CURRENT_CYCLE",
    "DRUG",
    "FMCG",
    "FOOD",
    "TOB",
    "Cycle",
    "Family",
    "InputError",
]
