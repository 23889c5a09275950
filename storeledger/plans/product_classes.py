"""Products classed A, B or C by their part in the sales value of their tax ID."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.operators.scope import DateLike
from storeledger.plans.products import product_sales
from storeledger.session import shared_dir
from storeledger.sources.tables import Tables


def classed_by_value(sold: DataFrame, limits: tuple[str, str] = ("0.80", "0.95")) -> DataFrame:
    """``cgc, codprod, valor`` with the place by value, the running share and the class.

    A product is A while those before it make less than the first limit of all positive
    value, B while less than the second, else C; one without positive value is always C.

    Rows are put in order over all tasks.  Each task's counts and sums then say where the
    next one goes on, so a tax ID with very many products is not sorted by one task.
    """
    shared_dir(sold.sparkSession)
    order = [F.desc_nulls_last("valor"), F.asc("codprod")]
    sold = sold.withColumn("_ganho", F.greatest(F.coalesce("valor", F.lit(0)), F.lit(0)).cast("decimal(38,2)"))
    placed = sold.repartitionByRange("cgc", *order).withColumn("_parte", F.spark_partition_id()).checkpoint()
    whole = Window.partitionBy("cgc")
    earlier = whole.orderBy("_parte").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("cgc", "_parte").agg(F.count("*").alias("_linhas"), F.sum("_ganho").alias("_soma"))
    parts = parts.select(
        "cgc",
        "_parte",
        F.coalesce(F.sum("_linhas").over(earlier), F.lit(0)).alias("_linhas"),
        F.coalesce(F.sum("_soma").over(earlier), F.lit(0)).alias("_soma"),
        F.sum("_soma").over(whole).alias("_total"),
    )
    inside = Window.partitionBy("cgc", "_parte").orderBy(*order)
    reached = F.col("_soma") + F.sum("_ganho").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    first, second = (F.col("_antes") < F.col("_total") * F.lit(Decimal(limit)) for limit in limits)
    return (
        placed.join(parts, ["cgc", "_parte"])
        .withColumn("posicao", (F.col("_linhas") + F.row_number().over(inside)).cast("bigint"))
        .withColumn("_ate", reached)
        .withColumn("_antes", F.col("_ate") - F.col("_ganho"))
        .select(
            "cgc",
            "codprod",
            "valor",
            "posicao",
            F.when(F.col("_total") > 0, F.col("_ate").cast("double") / F.col("_total").cast("double")).alias("acumulado"),
            F.when(F.col("_ganho") == 0, "C").when(first, "A").when(second, "B").otherwise("C").alias("classe"),
        )
    )


def abc_product_classes(t: Tables, start: DateLike, end: DateLike) -> DataFrame:
    """The class of every product sold in the period, per tax ID."""
    sold = product_sales(t, start, end).groupBy("cgc", "codprod").agg(F.sum("VALOR_VENDA").cast("decimal(38,2)").alias("valor"))
    return classed_by_value(sold)
