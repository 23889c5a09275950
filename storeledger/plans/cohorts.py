"""Customer retention: who comes back after a first purchase, when, and what they spend.

A customer is a customer code within one tax ID.  Orders shrink to one row per customer and
month before customers' first months are found, so the walk-in customer with a large share
of all orders is as light as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.codes import month_start, round2
from storeledger.functions.predicates import invoiced, is_transfer, return_sign, sale_only
from storeledger.operators.scope import branches
from storeledger.sources.tables import Tables


def customer_retention_cohorts(t: Tables) -> DataFrame:
    """Per tax ID, month of first purchase and months since: customers, their share, spend."""
    sales = t.cdoperc.where(sale_only() & (return_sign() == 1) & ~is_transfer()).select("codoper")
    monthly = (
        t.pedidoc.where(invoiced())
        .join(branches(t.filiais).select("codempresa", "cgc"), "codempresa")
        .join(sales, "codoper")
        .groupBy("cgc", "codcliente", month_start("datapedido").alias("mes"))
        .agg(F.sum(round2("totalpedido")).alias("valor"))
    )
    first = F.min("mes").over(Window.partitionBy("cgc", "codcliente"))
    cohorts = (
        monthly.withColumn("coorte", first)
        .groupBy("cgc", "coorte", F.months_between("mes", "coorte").cast("int").alias("meses"))
        .agg(F.count(F.lit(1)).alias("clientes"), F.sum("valor").alias("valor"))
    )
    whole = F.max(F.when(F.col("meses") == 0, F.col("clientes"))).over(Window.partitionBy("cgc", "coorte"))
    return cohorts.select(
        "cgc",
        "coorte",
        "meses",
        "clientes",
        (F.col("clientes") / whole).alias("retencao"),
        F.col("valor").cast("decimal(38,2)").alias("valor"),
    )
