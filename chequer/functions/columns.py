"""Scalar column expressions. All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC3 = "decimal(10,3)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: str | Column) -> Column:
    """bigint to int; with ANSI mode an out-of-range value fails the job."""
    return _col(c).cast("int")


def as_decimal3(c: str | Column) -> Column:
    """Seconds as decimal(10,3), rounding half up."""
    return _col(c).cast(DEC3)


def coalesce_default(c: str | Column, default) -> Column:
    return F.coalesce(_col(c), F.lit(default))


def normalize_enum(c: str | Column, allowed: Iterable[str], fallback: str) -> Column:
    """Upper-case a label and keep it if it is one of ``allowed``; anything
    else, null and padded text included, becomes ``fallback``. No trimming."""
    upper = F.upper(_col(c))
    return F.when(upper.isin(*allowed), upper).otherwise(F.lit(fallback))


def thousandths(c: str | Column) -> Column:
    """A decimal(10,3) value as an exact integer number of thousandths."""
    return (_col(c) * F.lit(1000)).cast("bigint")


def half_up_mean(total_thousandths: Column, n: Column) -> Column:
    """Exact mean of values given as a sum of thousandths, rounded half away
    from zero to 3 places, as decimal(10,3); null when ``n`` is 0.

    Integer arithmetic avoids the double rounding of a decimal division
    followed by a cast.
    """
    s = total_thousandths.cast("decimal(38,0)")
    cnt = n.cast("decimal(38,0)")
    q = F.floor((F.abs(s) * 2 + cnt) / (cnt * 2))
    signed = F.when(s < 0, -q).otherwise(q)
    return F.when(n > 0, (signed.cast("decimal(38,0)") / F.lit(1000)).cast(DEC3))


def is_blank(c: str | Column) -> Column:
    """True for an empty or all-whitespace string."""
    return F.regexp_like(_col(c), F.lit(r"^\s*$"))


def load_order(c: str | Column) -> Column:
    """A load marker (epoch seconds with microseconds, as text) as a number
    that orders loads; unparsable markers give null."""
    return _col(c).try_cast("decimal(24,6)")
