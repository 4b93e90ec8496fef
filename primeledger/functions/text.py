"""Text columns of the served page and the descriptions: tiers, bands and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from primeledger.settings import TierSettings

# Shown in place of a missing score on the page.
MISSING_MARK = "—"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tier(col: Column | str, tiers: TierSettings = TierSettings()) -> Column:
    """'elite' / 'strong' / 'solid' with inclusive bounds; null or NaN is 'solid'."""
    z = _c(col).cast("double")
    known = z.isNotNull() & ~F.isnan(z)
    return (
        F.when(known & (z >= F.lit(tiers.elite)), F.lit("elite"))
        .when(known & (z >= F.lit(tiers.strong)), F.lit("strong"))
        .otherwise(F.lit("solid"))
    )


def longevity_band(col: Column | str, tiers: TierSettings = TierSettings()) -> Column:
    """'long' / 'durable' / 'short' with inclusive bounds; null or NaN is 'short'."""
    z = _c(col).cast("double")
    known = z.isNotNull() & ~F.isnan(z)
    return (
        F.when(known & (z >= F.lit(tiers.long_band)), F.lit("long"))
        .when(known & (z >= F.lit(tiers.durable_band)), F.lit("durable"))
        .otherwise(F.lit("short"))
    )


def span_text(start: Column | str, end: Column | str) -> Column:
    """'START – END' for a prime span."""
    return F.concat_ws(" – ", _c(start), _c(end))


def span_label(start: Column | str, end: Column | str, count: Column | str) -> Column:
    """'Prime: START – END (N season)' or '(N seasons)'."""
    n = _c(count)
    unit = F.when(n == F.lit(1), F.lit("season")).otherwise(F.lit("seasons"))
    return F.concat(F.lit("Prime: "), span_text(start, end), F.lit(" ("), n.cast("string"), F.lit(" "), unit, F.lit(")"))


def search_match(name: Column | str, term: str | None) -> Column:
    """Case-insensitive substring match of a trimmed term; an empty term matches all rows."""
    needle = (term or "").strip().lower()
    if not needle:
        return F.lit(True)
    return F.coalesce(F.lower(_c(name)).contains(F.lit(needle)), F.lit(False))
