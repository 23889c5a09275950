"""Unusual ledger expense entries, flagged for review before a month is closed.

Each hand-entered cash or bank expense entry is compared with the history of its
(tax ID, branch, account) before the entry's month: the mean and standard deviation of
all earlier entries, also those before the requested period.  An entry is flagged when it
lies more than ``threshold`` standard deviations from that mean; a history of (nearly) equal
amounts counts as if it deviated by 1% of its mean.  Entries whose account has fewer than
``min_history`` earlier entries cannot be judged: they are listed as such, not left out.

The history is built from per-month figures (count, mean, variance) and a
running window over months, so an account with a very large share of the entries is
reduced to one row per month before any window or join sees it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.codes import month_start
from storeledger.operators.scope import DateLike, as_date
from storeledger.plans.expenses import bank_rows, cash_rows
from storeledger.sources.tables import Tables

GROUP = ["cgc", "FILIAL", "CONTACX"]
DEFAULT_THRESHOLD = 3.0
DEFAULT_MIN_HISTORY = 12
LEAST_DEVIATION = 0.01
FIRST_DAY = dt.date(1800, 1, 1)
FLAGGED, TOO_NEW = "fora do padrao", "historico curto"


def expense_entries(t: Tables, start: DateLike, end: DateLike) -> DataFrame:
    """Cash and bank expense entries with an amount, tagged with their ledger and month."""
    columns = [*GROUP, "DESCRICAO", "data", "valor", "historico"]
    cash = cash_rows(t, start, end).select(*columns, F.lit("caixa").alias("livro"))
    bank = bank_rows(t, start, end).select(*columns, F.lit("banco").alias("livro"))
    return (
        cash.unionByName(bank)
        .where(F.col("valor").isNotNull())
        .withColumn("mes", month_start("data"))
        .withColumn("x", F.col("valor").cast("double"))
    )


def monthly_history(entries: DataFrame) -> DataFrame:
    """Per (group, month): count, mean and deviation of all entries of earlier months."""
    monthly = entries.groupBy(*GROUP, "mes").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("media"), F.var_pop("x").alias("variancia")
    )
    months = Window.partitionBy(*GROUP).orderBy("mes")
    earlier = months.rowsBetween(Window.unboundedPreceding, -1)
    # Distances from the first month's mean stay small, so that their squares keep the digits.
    monthly = monthly.withColumn("origem", F.first("media").over(months)).withColumn("d", F.col("media") - F.col("origem"))
    history = monthly.select(
        *GROUP,
        "mes",
        "origem",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_hist"),
        F.sum(F.col("n") * F.col("d")).over(earlier).alias("s_hist"),
        F.sum(F.col("n") * (F.col("variancia") + F.col("d") * F.col("d"))).over(earlier).alias("ss_hist"),
    )
    count = F.nullif("n_hist", F.lit(0))
    shift = F.col("s_hist") / count
    variance = F.greatest(F.col("ss_hist") / count - shift * shift, F.lit(0.0))
    return history.select(
        *GROUP, "mes", "n_hist", (F.col("origem") + shift).alias("media_hist"), F.sqrt(variance).alias("desvio_hist")
    )


def expense_anomalies(
    t: Tables,
    start: DateLike,
    end: DateLike,
    threshold: float = DEFAULT_THRESHOLD,
    min_history: int = DEFAULT_MIN_HISTORY,
) -> DataFrame:
    """Entries of [start, end] far from their account's earlier history, or without enough.

    ``situacao`` tells the two apart; ``z`` is the distance in deviations, NULL without history.
    """
    entries = expense_entries(t, FIRST_DAY, end)
    history = monthly_history(entries)
    scored = entries.where(F.col("data") >= F.lit(as_date(start))).join(history, [*GROUP, "mes"])
    spread = F.greatest("desvio_hist", F.abs("media_hist") * LEAST_DEVIATION, F.lit(LEAST_DEVIATION))
    enough = F.col("n_hist") >= min_history
    return (
        scored.withColumn("z", F.when(enough, (F.col("x") - F.col("media_hist")) / spread))
        .where(~enough | (F.abs(F.col("z")) > threshold))
        .withColumn("situacao", F.when(enough, FLAGGED).otherwise(TOO_NEW))
        .select(
            *GROUP,
            "DESCRICAO",
            "livro",
            "data",
            "valor",
            "historico",
            "n_hist",
            F.round("media_hist", 4).alias("media_hist"),
            F.round("desvio_hist", 4).alias("desvio_hist"),
            F.round("z", 3).alias("z"),
            "situacao",
        )
    )
