"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK32 = 0xFFFFFFFF


def col(c: "Column | str") -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: "Column | str") -> Column:
    """The empty string becomes NULL; anything else, white space included, stays."""
    c = col(c)
    return F.when(c != "", c)


def hex16(c: "Column | str") -> Column:
    """A 64-bit value as 16 upper-case hex digits of its bit pattern.

    ``hex`` of a negative long already gives the two's-complement digits, so
    only non-negative values need the zero padding.
    """
    return F.lpad(F.upper(F.hex(col(c))), 16, "0")


def high32(c: "Column | str") -> Column:
    """Upper half of a packed 64-bit word, read as unsigned."""
    return F.shiftrightunsigned(col(c).cast("long"), 32)


def low32(c: "Column | str") -> Column:
    """Lower half of a packed 64-bit word."""
    return col(c).cast("long").bitwiseAND(F.lit(MASK32))


def ratio_half_up(num: "Column | str", den: "Column | str | int", places: int = 2) -> Column:
    """``num / den`` rounded half away from zero, computed on integers.

    Rounding the double quotient would give different answers for values
    such as 1.005 depending on the engine; integer arithmetic gives the
    exact decimal result.  ``den`` must be positive.
    """
    n = col(num).cast("long")
    d = (F.lit(den) if isinstance(den, int) else col(den)).cast("long")
    scale = 10**places
    doubled = F.abs(n) * (2 * scale) + d
    mag = F.round((doubled - doubled % (d * 2)) / (d * 2))
    q = F.when(n < 0, -mag).otherwise(mag)
    return (q.cast("double") / F.lit(float(scale))).alias("ratio")


def substr(c: "Column | str", length: int) -> Column:
    """The first ``length`` characters."""
    return F.substring(col(c), 1, length)


def label(c: "Column | str", mapping: dict[int, str], default: "str | None" = None) -> Column:
    """Map integer codes to labels through a literal map; unknown codes get ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked = F.try_element_at(F.create_map(*pairs), col(c).cast("long"))
    if default is None:
        return looked
    return F.coalesce(looked, F.lit(default))
