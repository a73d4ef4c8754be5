"""Reporting cycles, outlet families, and the measure column names derived from them."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from cellwave.errors import InputError


@dataclass(frozen=True)
class Family:
    """A population of outlets that is aggregated in every cycle.

    ``template`` is the format string for its measure names. An estimate belongs to the family if
    its ``flag`` column equals 1; a family without a flag includes every estimate.
    """

    name: str
    template: str
    flag: str | None = None

    def cycle_of(self, measure: str) -> str | None:
        """Parse the lowercase cycle name from ``measure``; None if the template does not match."""
        prefix, _, suffix = map(re.escape, self.template.partition("{cycle}"))
        match = re.fullmatch(f"{prefix}(.+){suffix}", measure, re.IGNORECASE)
        return match[1].lower() if match else None

    def series(self, columns: Iterable[str]) -> list[str]:
        """Return the ``columns`` that match this family's template, preserving their order."""
        return [column for column in columns if self.cycle_of(column)]


# The standard families, with the measure name templates used in summary sheets.
FMCG = Family("FMCG", "{cycle}_UE_all")
BEV = Family("BEV", "Bev_{cycle}", "bev_hand")
TOB = Family("TOB", "Tob_{cycle}", "cig_hand")
FOOD = Family("FOOD", "Food_{cycle}", "food_hand")
DRUG = Family("DRUG", "Drug_{cycle}", "drug_hand")
FAMILIES = (FMCG, BEV, TOB, FOOD, DRUG)


@dataclass(frozen=True)
class Cycle:
    """A reporting cycle and the handler families aggregated alongside the all-outlet total.

    The name only labels the new measures; it never filters estimates. A lowercase name produces
    the lowercase measure names of stored tables (``bev_w8910``); any other name produces the
    casing used in summary sheets (``Bev_W8910``).
    """

    name: str
    handlers: tuple[Family, ...] = (BEV, TOB)

    def __post_init__(self) -> None:
        if not self.name or self.name != self.name.strip():
            raise InputError(f"a cycle name must not be empty or padded: {self.name!r}")
        if len({family.name for family in self.families}) < len(self.families):
            raise InputError("a cycle takes each family once")

    @property
    def families(self) -> tuple[Family, ...]:
        """The families in dashboard display order."""
        return (FMCG, *self.handlers)

    @property
    def measures(self) -> list[str]:
        """This cycle's measure column names, one per family."""
        return [self.measure(family) for family in self.families]

    @property
    def flags(self) -> list[str]:
        """The distinct estimate flag columns for this cycle's handler families."""
        return list(
            dict.fromkeys(family.flag for family in self.handlers if family.flag)
        )

    @property
    def total(self) -> str:
        """The name of this cycle's all-outlet total column."""
        return self.measure(FMCG)

    def measure(self, family: Family) -> str:
        """Return this cycle's measure column name for ``family``."""
        name = family.template.format(cycle=self.name)
        return name.lower() if self.name.islower() else name


CURRENT_CYCLE = Cycle("w8910")
CURRENT_SHEET_CYCLE = Cycle("W8910")
CURRENT_WAVES = (8, 9, 10)
