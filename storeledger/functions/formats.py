"""Display text for amounts, counts and quantities, computed as columns.

Currency is Brazilian (``R$ 1.234,50``: '.' groups thousands, ',' precedes two decimals,
a no-break space after the symbol, a leading '-' for negatives), while counts and kilos
use English separators (``1,234`` and ``1,234.50 Kg``).  Rounding is half-even, as
``format_number`` does.  NULL gives NULL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeledger.functions.codes import ColumnOrName, col

NBSP = "\u00a0"
CURRENCY = "R$"
# The zero label of the payment chart uses an ordinary space.
ZERO_TENDER_TEXT = "R$ 0,00"


def brl(c: ColumnOrName) -> Column:
    """Brazilian currency text: ``R$`` + U+00A0 + ``1.234,50``, ``-`` in front when negative."""
    value = col(c)
    digits = F.translate(F.format_number(F.abs(value), 2), ",.", ".,")
    sign = F.when(value < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.lit(CURRENCY + NBSP), digits)


def tender_text(c: ColumnOrName) -> Column:
    """Payment-chart label: ``R$ 0,00`` for zero or negative, otherwise :func:`brl`."""
    value = col(c)
    return F.when(value <= 0, F.lit(ZERO_TENDER_TEXT)).otherwise(brl(value))


def count_text(c: ColumnOrName) -> Column:
    """An integer with ',' grouping thousands, e.g. ``1,234``."""
    return F.format_number(col(c), 0)


def kg_text(c: ColumnOrName) -> Column:
    """A quantity with English separators and two decimals, then `` Kg``."""
    return F.concat(F.format_number(col(c), 2), F.lit(" Kg"))


def product_label(code: ColumnOrName, name: ColumnOrName) -> Column:
    """``code - name``; NULL when either part is NULL."""
    return F.concat(col(code).cast("string"), F.lit(" - "), col(name))


def account_label(name: ColumnOrName, code: ColumnOrName) -> Column:
    """``name (code)``; NULL when either part is NULL."""
    return F.concat(col(name), F.lit(" ("), col(code), F.lit(")"))
