"""Branch and period selection shared by the reports."""

from __future__ import annotations

import datetime as dt
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.codes import code, trim_tax_id

if TYPE_CHECKING:
    from storeledger.sources.tables import Tables

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def in_period(c: str | Column, start: DateLike, end: DateLike) -> Column:
    """Rows whose date lies in [start, end], both ends included."""
    column = F.col(c) if isinstance(c, str) else c
    return column.between(F.lit(as_date(start)), F.lit(as_date(end)))


def branches(filiais: DataFrame, tax_id: str | None = None, blank_for_null: bool = False) -> DataFrame:
    """Branches with their tax ID right-trimmed as ``cgc``; for one tax ID, only its branches.

    Branches without a tax ID are left out, unless ``blank_for_null`` reads their NULL as
    ``''`` (the bank ledger's rule), in which case they form the tax ID ``''``.
    """
    cgc = code("cgc")
    if blank_for_null:
        cgc = F.coalesce(cgc, F.lit(""))
    selected = filiais.select("codempresa", "nomeempresa", cgc.alias("cgc")).where(F.col("cgc").isNotNull())
    if tax_id is not None:
        selected = selected.where(F.col("cgc") == F.lit(trim_tax_id(tax_id)))
    return selected


def branch_codes(filiais: DataFrame, tax_id: str) -> list[int]:
    """The codes of the branches of one tax ID (a NULL tax ID read as ``''``).

    A tax ID covers a handful of branches, so the list is tiny; it lets a one-tax-ID report
    filter the fact tables on a literal that reaches the Parquet scan.
    """
    rows = branches(filiais, tax_id, blank_for_null=True).select("codempresa").distinct().collect()
    return sorted(r.codempresa for r in rows)


# Fact tables and the column holding their branch code.  Customer credits are left out:
# a settlement matches credits booked in any branch.
BRANCH_COLUMN = {
    "pedidoc": "codempresa",
    "pedidoi": "codempresa",
    "encefat": "codempresa",
    "docurec": "codempresa",
    "movimen": "codempresa",
    "moviban": "codempresaorigem",
}


def for_tax_id(t: Tables, tax_id: str) -> Tables:
    """The tables with every fact table cut to the branches of one tax ID.

    The reports would select those branches through their branch join anyway; the
    literal filter lets the scans skip the other branches' files and row groups.
    """
    codes = branch_codes(t.filiais, tax_id)
    return t.restrict(**{name: F.col(column).isin(codes) for name, column in BRANCH_COLUMN.items()})
