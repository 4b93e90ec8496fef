"""Numeric column helpers: safe ratios, staged decimals, browser-style parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den in double precision; null when den is 0 or either side is null."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def to_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` places; null when the value does not fit."""
    return _c(col).try_cast(f"decimal({precision},{scale})")


def clean_double(col: Column | str) -> Column:
    """NaN becomes null and negative zero becomes zero, so JSON and comparisons stay exact."""
    c = _c(col).cast("double")
    return F.when(~F.isnan(c), c + F.lit(0.0))


# Characters a browser's Number() and String.prototype.trim() treat as white space.
JS_WHITESPACE = r"[\s\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]"

# A decimal numeric literal as Number() reads it, after trimming.
JS_DECIMAL = r"^[+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$"


def js_trim(col: Column) -> Column:
    """Strip leading and trailing white space the way a browser does."""
    return F.regexp_replace(col, f"^{JS_WHITESPACE}+|{JS_WHITESPACE}+$", "")


def js_number(col: Column | str) -> Column:
    """Read text as a browser's ``Number()`` does; NaN when it is not a number.

    Blank text is 0; decimal literals with one optional sign and an exponent,
    ``Infinity`` and unsigned ``0x``/``0o``/``0b`` integers are accepted.
    A null input gives null.
    """
    s = js_trim(_c(col))
    body = F.regexp_replace(s, r"^[+-]", "")
    negative = F.startswith(s, F.lit("-"))
    infinity = F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    digits = F.regexp_replace(s, "^..0*", "")

    def integer(base: int, most: int) -> Column:
        """Digits of a number below 2 ** 64; longer ones count as 2 ** 64."""
        return (F.when(digits == "", F.lit(0.0)).when(F.length(digits) > most, F.lit(2.0 ** 64))
                .otherwise(F.conv(digits, base, 10).cast("double")))

    return (
        F.when(s.isNull(), F.lit(None).cast("double"))
        .when(s == "", F.lit(0.0))
        .when(s.rlike(JS_DECIMAL), F.when(body == "Infinity", infinity).otherwise(s.try_cast("double")))
        .when(s.rlike(r"^0[xX][0-9a-fA-F]+$"), integer(16, 16))
        .when(s.rlike(r"^0[oO][0-7]+$"), integer(8, 21))
        .when(s.rlike(r"^0[bB][01]+$"), integer(2, 64))
        .otherwise(F.lit(float("nan")))
    )


def url_component(col: Column) -> Column:
    """Percent-decode a query-string component with '+' as space; malformed escapes stay as text."""
    return F.coalesce(F.try_url_decode(col), F.regexp_replace(col, r"\+", " "))


def fixed2(col: Column | str) -> Column:
    """Text with exactly two decimals, rounded to nearest from the exact binary value.

    Matches a browser's ``toFixed(2)``: 2.675 (stored as 2.67499...) shows
    '2.67', a tie on the exact value goes to the larger magnitude, and a small
    negative value shows '-0.00'. Null and NaN give null. The exact product
    ``|x| * 100`` is carried as ``p + e`` (Dekker's two-product), so the choice
    between the two nearest hundredths never depends on a rounded product.
    """
    x = _c(col).cast("double")
    a = F.abs(x)
    p = a * F.lit(100.0)
    split = a * F.lit(134217729.0)
    hi = split - (split - a)
    lo = a - hi
    err = (hi * F.lit(100.0) - p) + lo * F.lit(100.0)
    floor_p = F.floor(p).cast("double")
    above_half = ((p - floor_p - F.lit(0.5)) + err) >= F.lit(0.0)
    n = (floor_p + F.when(above_half, F.lit(1.0)).otherwise(F.lit(0.0))).cast("long")
    body = F.concat((n / F.lit(100)).cast("long").cast("string"), F.lit("."),
                    F.lpad((n % F.lit(100)).cast("string"), 2, "0"))
    sign = F.when(x < F.lit(0.0), F.lit("-")).otherwise(F.lit(""))
    return F.when(x.isNotNull() & ~F.isnan(x), F.concat(sign, body))
