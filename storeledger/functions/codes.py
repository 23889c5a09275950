"""Column expressions for codes, flags, tax IDs and amounts.

Codes, flags and tax IDs in the extracts may carry trailing spaces (``'S '``, ``'65 '``);
they compare equal to their trimmed form.  Case is significant: ``'s'`` is not ``'S'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: ColumnOrName) -> Column:
    """A code, flag or tax ID with trailing spaces removed."""
    return F.rtrim(col(c))


def is_flag(c: ColumnOrName, value: str = "S") -> Column:
    """True where the flag equals ``value`` (trailing spaces ignored); NULL stays NULL."""
    return code(c) == F.lit(value)


def trim_tax_id(tax_id: str) -> str:
    """A requested tax ID compared the way stored ones are: without trailing spaces."""
    return tax_id.rstrip(" ")


def round2(c: ColumnOrName) -> Column:
    """Two decimal places, halves away from zero, as ``decimal(38,2)``."""
    return F.round(col(c), 2).cast("decimal(38,2)")


def money4(c: ColumnOrName) -> Column:
    """An unrounded amount as ``decimal(38,4)``."""
    return col(c).cast("decimal(38,4)")


def exact_ratio2(value: ColumnOrName, count: ColumnOrName) -> Column:
    """``value / count`` rounded once to two places, halves away from zero; NULL for 0.

    ``value`` has two decimals.  The quotient is taken on integer cents, so no
    intermediate rounding of a wide decimal quotient can move the result by a cent:
    ``q = (2·|cents| + |n|) div (2·|n|)``, with the sign of ``cents·n``.
    """
    cents = (col(value) * 100).cast("decimal(38,0)")
    n = col(count).cast("decimal(38,0)")
    num = F.abs(cents) * 2 + F.abs(n)
    den = F.abs(n) * 2
    quotient = ((num - num % den) / den).cast("decimal(38,0)")
    signed = F.when((cents < 0) != (n < 0), -quotient).otherwise(quotient)
    return F.when(n == 0, F.lit(None)).otherwise(signed / 100).cast("decimal(38,2)")


def month_start(c: ColumnOrName) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(col(c), "month")
