"""Cross-source name join key, built from JVM-side string functions only.

The key of a name: delete '.', straight apostrophes and hyphens; strip accents
(canonical decomposition, then drop combining marks); lower-case; drop one
trailing generational suffix; then replace each non-overlapping
"whitespace, single letter, whitespace" run by one space. Nothing is trimmed
and letters without a decomposition (đ, ø, ł, ß) are kept.

Spark has no Unicode normalisation function, so accent stripping is a
``translate`` over a table generated from :mod:`unicodedata` for the
precomposed Latin, Greek and Cyrillic letters, followed by removal of any
combining mark (``\\p{Mn}``) that arrived already decomposed.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted before folding: full stop, straight apostrophe, hyphen.
DELETED_PUNCTUATION = ".'-"

# Generational suffixes removed once from the end of a lower-cased name.
SUFFIX_PATTERN = r"\s+(jr|sr|ii|iii|iv|v)\z"

# A single letter standing between two whitespace characters (a middle initial).
INITIAL_PATTERN = r"\s[a-z]\s"

# Unicode blocks whose precomposed letters are folded: Latin-1 Supplement,
# Latin Extended-A/B, Greek and Coptic, Cyrillic, Latin Extended Additional,
# Greek Extended.
_FOLDED_BLOCKS = (
    (0x00C0, 0x024F),
    (0x0370, 0x03FF),
    (0x0400, 0x04FF),
    (0x1E00, 0x1EFF),
    (0x1F00, 0x1FFF),
)


@lru_cache(maxsize=1)
def accent_fold_table() -> tuple[str, str]:
    """(from, to) strings for ``translate``: each precomposed letter to its base letter."""
    src, dst = [], []
    for lo, hi in _FOLDED_BLOCKS:
        for code in range(lo, hi + 1):
            ch = chr(code)
            letter, *marks = unicodedata.normalize("NFD", ch)
            if marks and all(unicodedata.category(m) == "Mn" for m in marks):
                src.append(ch)
                dst.append(letter)
    return "".join(src), "".join(dst)


def fold_accents(col: Column) -> Column:
    """Remove accents: precomposed letters via ``translate``, loose marks via regex."""
    src, dst = accent_fold_table()
    return F.regexp_replace(F.translate(col, src, dst), r"\p{Mn}", "")


def name_key(col: Column | str) -> Column:
    """Cross-source join key of a player name (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.translate(c, DELETED_PUNCTUATION, "")
    lowered = F.lower(fold_accents(stripped))
    no_suffix = F.regexp_replace(lowered, SUFFIX_PATTERN, "")
    return F.regexp_replace(no_suffix, INITIAL_PATTERN, " ")
