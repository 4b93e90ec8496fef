"""Column -> Column expressions used throughout the job; all run inside the JVM."""

from primeledger.functions.names import name_key
from primeledger.functions.numbers import clean_double, fixed2, js_number, safe_ratio, to_decimal
from primeledger.functions.seasons import is_modern, is_old, season_end_year
from primeledger.functions.text import longevity_band, search_match, span_label, span_text, tier

__all__ = [
    "name_key", "clean_double", "fixed2", "js_number", "safe_ratio", "to_decimal",
    "is_modern", "is_old", "season_end_year", "longevity_band", "search_match", "span_label",
    "span_text", "tier",
]
