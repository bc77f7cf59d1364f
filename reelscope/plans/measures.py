"""Film measures whose definition depends on the columns a table has.

Run per theatre has several definitions in use: the stored value, or
opening (or worldwide) revenue divided by the theatre count.  The stored
value is preferred when the table has it; otherwise the ratio is derived
and the caller is told which definition was used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_MODES = ("stored", "coalesced", "performance", "distribution", "worldwide")
_NUMERATORS = {
    "coalesced": ("_dist_opening", "_perf_opening"),
    "performance": ("_perf_opening",),
    "distribution": ("_dist_opening",),
    "worldwide": ("worldwide_box_office",),
}


def per_theatre(numerator: Column, theatres: Column) -> Column:
    """A ratio per theatre as a double; null when theatres is null or zero."""
    t = theatres.cast("double")
    return F.when(t != 0, numerator.cast("double") / t)


def run_per_theatre(df: DataFrame, mode: str = "stored") -> tuple[Column, str]:
    """The run-per-theatre column for ``df`` and the definition it follows.

    ``stored`` uses ``avg_run_per_theatre`` when present and falls back to
    ``coalesced`` (distribution opening revenue, else performance opening
    revenue, per theatre).  Ratios need ``theatre_count``; without it a
    ValueError is raised.  Opening revenues are read from ``_dist_opening``
    and ``_perf_opening``.
    """
    if mode not in RUN_MODES:
        raise ValueError(f"unknown run-per-theatre mode {mode!r}")
    if mode == "stored":
        if "avg_run_per_theatre" in df.columns:
            return F.col("avg_run_per_theatre"), "stored"
        mode = "coalesced"
    if "theatre_count" not in df.columns:
        raise ValueError("run per theatre needs theatre_count to derive a ratio")
    present = [c for c in _NUMERATORS[mode] if c in df.columns]
    if not present:
        raise ValueError(f"run per theatre ({mode}) needs one of {_NUMERATORS[mode]}")
    numerator = F.coalesce(*[F.col(c) for c in present]) if len(present) > 1 else F.col(present[0])
    return per_theatre(numerator, F.col("theatre_count")), mode
