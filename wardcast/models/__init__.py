"""Single-series fitting routines. `wardcast.operators.fitting` applies them to all series on the executors.

A `Roster` maps model family names to routines. Extend one to add a family: `{**STANDARD_FAMILIES, "mine": my_routine}`.
"""

from collections.abc import Mapping
from wardcast.models.base import Fit, History, Routine

__all__ = [
    "BASELINE",
    "BASELINE_ONLY",
    "STANDARD_FAMILIES",
    "Fit",
    "History",
    "Roster",
    "Routine",
]

Roster = Mapping[str, Routine | None]

# The baseline repeats the last week. It is implemented as a column expression, so it needs no fitting routine.
BASELINE = "seasonal_naive"
BASELINE_ONLY: Roster = {BASELINE: None}

STANDARD_FAMILIES: Roster = {
    **BASELINE_ONLY,
}
