"""Expenses that were probably booked more than once, in one ledger or in both."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.codes import code, money4
from storeledger.functions.predicates import entered_by_hand, outside_transfer_accounts, reportable_debit_account
from storeledger.sources.tables import Tables


def repeated_expense_entries(t: Tables, days: int = 3) -> DataFrame:
    """Runs of entries of one branch, account and amount, each at most ``days`` after the one before.

    Only entries that the expense report counts take part.  ``excesso`` is what the report
    has too much if a run is one expense.  Entries are counted by date before they are put in
    order, so that the longest list to sort has one row for each date.
    """
    cash = t.movimen.select("codempresa", code("contacx").alias("contacx"), F.col("dt_movimento").alias("data"), "lancavulso", "valormov", F.lit(1).alias("caixa"))
    bank = t.moviban.where(outside_transfer_accounts("cc")).select(
        F.col("codempresaorigem").alias("codempresa"), code("cc").alias("contacx"), F.col("datamov").alias("data"), "lancavulso", "valormov", F.lit(0).alias("caixa")
    )
    accounts = t.pcontas.where(reportable_debit_account()).select(code("contacx").alias("contacx"))
    same = ["codempresa", "contacx", "valor"]
    by_date = (
        cash.unionByName(bank)
        .where(entered_by_hand() & (F.col("valormov") > 0))
        .join(accounts, "contacx", "left_semi")
        .groupBy("codempresa", "contacx", money4("valormov").alias("valor"), "data")
        .agg(F.sum("caixa").alias("caixa"), F.sum(1 - F.col("caixa")).alias("banco"))
    )
    in_order = Window.partitionBy(*same).orderBy("data")
    begins = F.coalesce(F.date_diff("data", F.lag("data").over(in_order)) > days, F.lit(True)).cast("int")
    runs = by_date.withColumn("_inicia", begins).withColumn("_serie", F.sum("_inicia").over(in_order))
    entries = F.col("caixa") + F.col("banco")
    return (
        runs.groupBy(*same, "_serie")
        .agg(F.min("data").alias("inicio"), F.max("data").alias("fim"), F.sum("caixa").alias("caixa"), F.sum("banco").alias("banco"))
        .where(entries > 1)
        .select(*same, "inicio", "fim", "caixa", "banco", money4(F.col("valor").cast("decimal(18,4)") * (entries - 1)).alias("excesso"))
    )
