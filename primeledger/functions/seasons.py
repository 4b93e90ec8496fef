"""Season label arithmetic. Seasons are 'YYYY-YY' text named by their end year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from primeledger.settings import MODERN_FIRST_SEASON


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def season_end_year(col: Column | str) -> Column:
    """Start year + 1, so '1999-00' is 2000."""
    return F.substring(_c(col), 1, 4).cast("int") + F.lit(1)


def is_modern(col: Column | str, first_modern: str = MODERN_FIRST_SEASON) -> Column:
    """True for seasons covered by source A (text comparison of labels)."""
    return _c(col) >= F.lit(first_modern)


def is_old(col: Column | str, first_modern: str = MODERN_FIRST_SEASON) -> Column:
    """True for seasons covered only by source B."""
    return _c(col) < F.lit(first_modern)
