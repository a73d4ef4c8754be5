"""Additional analyses of a cycle: breakdowns, changes, sampling precision and reporting areas."""

from cellwave.plans.analysis.areas import linked_regions
from cellwave.plans.analysis.breakdowns import (
    channel_coverage,
    drilldown_cube,
    handler_penetration,
)
from cellwave.plans.analysis.change import growth_decomposition, like_for_like_change
from cellwave.plans.analysis.rankings import (
    cell_concentration,
    largest_movers,
    share_shift,
)
from cellwave.plans.analysis.sampling import (
    backcheck_sample,
    change_significance,
    sampling_errors,
)
from cellwave.plans.analysis.sketches import (
    approx_psu_coverage,
    approx_universe_quantiles,
)

__all__ = [
    "approx_psu_coverage",
    "approx_universe_quantiles",
    "backcheck_sample",
    "cell_concentration",
    "change_significance",
    "channel_coverage",
    "drilldown_cube",
    "growth_decomposition",
    "handler_penetration",
    "largest_movers",
    "like_for_like_change",
    "linked_regions",
    "sampling_errors",
    "share_shift",
]
