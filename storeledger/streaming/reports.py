"""Reports kept current as fact rows arrive as streams.

* :func:`daily_sales` - the daily branch sales summary as settlements arrive;
* :func:`monthly_expenses` - consolidated monthly expenses as cash, bank and receivable
  rows arrive; the positive-fee rule is applied to each month's final card-fee total;
* :func:`monthly_product_sales` - per-product monthly quantity and value as order lines
  arrive, including lines whose header exists only in the static header table.

Each runs the batch report's plan with the streamed table swapped in (see
:mod:`storeledger.streaming.runner`) and returns the sink's contents once every
available file has been consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from storeledger.operators.scope import DateLike
from storeledger.plans import expenses, products, sales
from storeledger.sources.tables import Tables
from storeledger.streaming.runner import current_rows, read_fact_stream, run_changelog


def daily_sales(t: Tables, stream_source: str, start: DateLike, end: DateLike, sink: str, checkpoint: str) -> DataFrame:
    """Daily sales summary per (tax ID, invoice day, branch) with settlements streamed."""
    settlements = read_fact_stream(t.spark, stream_source, "encefat")
    aggregated = sales.daily_sales_summary(t.replace(encefat=settlements), start, end)
    run_changelog(aggregated, sink, checkpoint)
    return current_rows(t.spark, sink, ["cgc", "dia", "TEXTO_FILIAL"], aggregated)


def monthly_expenses(t: Tables, stream_source: str, start: DateLike, end: DateLike, sink: str, checkpoint: str) -> DataFrame:
    """Monthly consolidated expenses with the three ledgers streamed.

    The stream keeps one subtotal per (key, month, arm); the card-fee rule is applied to
    the current subtotals when the arms are added, so a fee subtotal that was negative
    earlier but ends positive is reported, and the reverse is not.
    """
    streamed = t.replace(
        movimen=read_fact_stream(t.spark, stream_source, "movimen"),
        docurec=read_fact_stream(t.spark, stream_source, "docurec"),
        moviban=read_fact_stream(t.spark, stream_source, "moviban"),
    )
    totals = expenses.arm_totals(expenses.expense_arm_rows(streamed, start, end), extra=("mes",))
    run_changelog(totals, sink, checkpoint)
    keys = ["cgc", "mes", "FILIAL", "CONTACX", "DESCRICAO", "arm"]
    return expenses.consolidate_arm_totals(current_rows(t.spark, sink, keys, totals), extra=("mes",))


def monthly_product_sales(
    t: Tables, stream_source: str, start: DateLike, end: DateLike, sink: str, checkpoint: str
) -> DataFrame:
    """Per-product monthly quantity and value with order lines streamed."""
    lines = read_fact_stream(t.spark, stream_source, "pedidoi")
    aggregated = products.product_sales_by_month(t.replace(pedidoi=lines), start, end)
    run_changelog(aggregated, sink, checkpoint)
    return current_rows(t.spark, sink, ["cgc", "mes", "TEXTO_NOMEEMPRESA", "codprod", "descricao"], aggregated)
