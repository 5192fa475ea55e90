"""Reusable column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from labels: ASCII controls \t \n \v \f \r, space, the file/group/record/unit
# separators U+001C-U+001F, NEXT LINE U+0085 and every Unicode separator (\p{Z}, which holds the
# no-break space U+00A0, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000).
_WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]"
EDGE_WHITESPACE = rf"^{_WS}+|{_WS}+$"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode separators included."""
    return F.regexp_replace(c, EDGE_WHITESPACE, "")


def normalise_label(c: Column) -> Column:
    """Label text trimmed of Unicode white space and upper-cased; empty text becomes null."""
    s = F.upper(strip_unicode(c))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def nan_to_null(c: Column) -> Column:
    """NaN becomes null, so that it counts as missing in every aggregate."""
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(c: Column, places: int = 4) -> Column:
    """Round a double half to even at ``places`` decimals (0.92265 gives 0.9226)."""
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def seeded_hash(seed, id_col: str | Column) -> Column:
    """Hex md5 of 'seed:id': a reproducible order that depends only on the seed and the id."""
    seed_c = seed if isinstance(seed, Column) else F.lit(str(seed))
    idc = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat_ws(":", seed_c.cast("string"), idc.cast("string")))


def safe_div(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den as double, ``default`` when the denominator is zero or null."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return q if default is None else F.coalesce(q, F.lit(float(default)))


def array_argmax(arr: Column) -> Column:
    """0-based position of the largest entry, the lowest position on ties."""
    return (F.array_position(arr, F.array_max(arr)) - F.lit(1)).cast("int")
