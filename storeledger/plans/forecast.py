"""Daily net sales forecast per tax ID, for staffing and cash planning.

The estimator is a seasonal weekly average: the forecast for a future day is the mean
net branch sales of the same weekday over the last ``weeks`` complete weeks before the
forecast origin, days without sales counting as zero.  All tax IDs share the origin, the end
of the requested period, so one late invoice cannot move a company's forecast.  It needs only grouped sums, so
the history is reduced per (tax ID, weekday) on the executors and nothing is collected;
each tax ID's forecast is independent of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.operators.scope import DateLike, as_date
from storeledger.plans.sales import daily_sales_summary
from storeledger.sources.tables import Tables

DEFAULT_WEEKS = 8
DEFAULT_HORIZON = 28


def daily_net_sales(t: Tables, start: DateLike, end: DateLike) -> DataFrame:
    """Net branch sales (``VALOR_VENDASFILIAL``) per tax ID and invoice day."""
    return (
        daily_sales_summary(t, start, end)
        .groupBy("cgc", "dia")
        .agg(F.sum("VALOR_VENDASFILIAL").alias("vendas"))
    )


def weekday_average_forecast(
    history: DataFrame, last_day: DateLike, horizon: int = DEFAULT_HORIZON, weeks: int = DEFAULT_WEEKS
) -> DataFrame:
    """Forecast ``horizon`` days after ``last_day`` from a (cgc, dia, vendas) history.

    Output: ``cgc, dia, dia_semana, previsao, origem`` where ``origem`` is the last day
    and ``previsao`` the same-weekday mean of the trailing window.
    """
    history = history.where(F.col("dia") <= F.lit(as_date(last_day)))
    origin = history.select("cgc").distinct().withColumn("origem", F.lit(as_date(last_day)))
    window_days = weeks * 7
    recent = (
        history.join(origin, "cgc")
        .where(F.col("dia") > F.date_sub("origem", window_days))
        .groupBy("cgc", F.dayofweek("dia").alias("dia_semana"))
        .agg(F.sum("vendas").alias("soma"))
    )
    future = origin.select(
        "cgc",
        "origem",
        F.explode(F.sequence(F.date_add("origem", 1), F.date_add("origem", horizon))).alias("dia"),
    ).withColumn("dia_semana", F.dayofweek("dia"))
    return future.join(recent, ["cgc", "dia_semana"], "left").select(
        "cgc",
        "dia",
        "dia_semana",
        F.round(F.coalesce("soma", F.lit(0)) / F.lit(weeks), 2).cast("decimal(38,2)").alias("previsao"),
        "origem",
    )


def daily_sales_forecast(
    t: Tables, start: DateLike, end: DateLike, horizon: int = DEFAULT_HORIZON, weeks: int = DEFAULT_WEEKS
) -> DataFrame:
    """Next ``horizon`` days of net sales per tax ID from the daily history of [start, end]."""
    return weekday_average_forecast(daily_net_sales(t, start, end), end, horizon, weeks)
