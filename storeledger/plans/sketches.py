"""Approximate per-month statistics with bounded error, from mergeable sketches.

Both aggregates are computed partially on each task and merged after the shuffle, so a
month or tax ID holding a large share of the rows never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.codes import month_start
from storeledger.functions.predicates import invoiced, sale_only
from storeledger.operators.scope import branches
from storeledger.sources.tables import Tables

# Quantile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def invoiced_sales(t: Tables) -> DataFrame:
    """Invoiced headers with an invoice date, of operations flagged sale, per tax ID and month."""
    sale_ops = t.cdoperc.where(sale_only()).select("codoper")
    return (
        t.pedidoc.where(invoiced() & F.col("datafatura").isNotNull())
        .join(sale_ops, "codoper")
        .join(branches(t.filiais).select("codempresa", "cgc"), "codempresa")
        .withColumn("mes", month_start("datafatura"))
    )


def approx_ticket_quantiles(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of rounded order totals per tax ID and month.

    ``n`` is exact; the percentiles are data values whose rank is within ``n/accuracy``
    of the exact ones.
    """
    values = invoiced_sales(t).where(F.col("totalpedido").isNotNull()).select(
        "cgc", "mes", F.round("totalpedido", 2).cast("decimal(38,2)").alias("valor")
    )
    stats = values.groupBy("cgc", "mes").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("valor", [0.5, 0.9], accuracy).alias("q"),
    )
    return stats.select(
        "cgc",
        "mes",
        "n",
        F.col("q")[0].cast("decimal(38,2)").alias("p50"),
        F.col("q")[1].cast("decimal(38,2)").alias("p90"),
    )


def approx_distinct_customers(t: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct buying customers per tax ID and month (HyperLogLog++)."""
    return (
        invoiced_sales(t)
        .groupBy("cgc", "mes")
        .agg(F.approx_count_distinct("codcliente", rsd).cast("bigint").alias("clientes_est"))
    )
