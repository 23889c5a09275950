"""Approximate statistics within their bounds; forecast and anomaly flags against brute force."""

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from storeledger import jobs
from storeledger.plans import anomalies, forecast, products, sketches
from storeledger.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.01"))


def test_quantiles_within_rank_error(t):
    values = defaultdict(list)
    for r in sketches.invoiced_sales(t).where(F.col("totalpedido").isNotNull()).select(
        "cgc", "mes", F.round("totalpedido", 2).alias("v")
    ).collect():
        values[(r.cgc, r.mes)].append(r.v)
    for r in sketches.approx_ticket_quantiles(t).collect():
        data = sorted(values[(r.cgc, r.mes)])
        n = len(data)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(data) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_customers_within_relative_error(t):
    exact = {
        (r.cgc, r.mes): r.n
        for r in sketches.invoiced_sales(t).groupBy("cgc", "mes").agg(F.countDistinct("codcliente").alias("n")).collect()
    }
    for r in sketches.approx_distinct_customers(t).collect():
        true = exact[(r.cgc, r.mes)]
        assert abs(r.clientes_est - true) <= 0.05 * true + 1


def test_heavy_hitters_meet_the_bounds(t):
    counts = products.line_counts_by_product(t).collect()
    per_tax = defaultdict(dict)
    for r in counts:
        per_tax[r.cgc][r.codprod] = r.linhas
    listed = defaultdict(dict)
    for r in products.approx_top_products(t).collect():
        listed[r.cgc][r.codprod] = r.linhas_est
    for tax, truth in per_tax.items():
        n = sum(truth.values())
        top = sorted(truth.values(), reverse=True)[:20]
        for prod, est in listed[tax].items():
            assert abs(est - truth[prod]) <= 0.001 * n
            assert truth[prod] >= 0.005 * n or truth[prod] >= top[-1]
        for prod, c in truth.items():
            if c > 0.01 * n:
                assert prod in listed[tax]


def test_forecast_equals_brute_force(t):
    start, end = jobs.order_period(t)
    history = forecast.daily_net_sales(t, start, end).collect()
    series = defaultdict(dict)
    for r in history:
        series[r.cgc][r.dia] = r.vendas
    result = forecast.daily_sales_forecast(t, start, end, horizon=14, weeks=4).collect()
    assert len(result) == 14 * len(series)
    for r in result:
        days = series[r.cgc]
        origin = end
        assert r.origem == origin
        same_weekday = [
            days.get(origin - dt.timedelta(days=k)) or 0
            for k in range(0, 28)
            if (origin - dt.timedelta(days=k)).weekday() == r.dia.weekday()
        ]
        expected = (sum(same_weekday, Decimal(0)) / 4).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.previsao == expected


def test_anomalies_equal_brute_force(t):
    start, end = jobs.ledger_period(t)
    entries = anomalies.expense_entries(t, start, end).select("cgc", "FILIAL", "CONTACX", "mes", "x", "data", "historico").collect()
    groups = defaultdict(list)
    for e in entries:
        groups[(e.cgc, e.FILIAL, e.CONTACX)].append(e)
    expected = set()
    for rows in groups.values():
        for e in rows:
            earlier = [o.x for o in rows if o.mes < e.mes]
            if len(earlier) < anomalies.DEFAULT_MIN_HISTORY:
                expected.add((e.cgc, e.FILIAL, e.CONTACX, e.data, round(e.x, 4), anomalies.TOO_NEW))
                continue
            mean = sum(earlier) / len(earlier)
            sd = math.sqrt(max(sum(v * v for v in earlier) / len(earlier) - mean * mean, 0.0))
            if abs(e.x - mean) / max(sd, abs(mean) / 100, 0.01) > anomalies.DEFAULT_THRESHOLD:
                expected.add((e.cgc, e.FILIAL, e.CONTACX, e.data, round(e.x, 4), anomalies.FLAGGED))

    def flags(first):
        found = anomalies.expense_anomalies(t, first, end).collect()
        return {(r.cgc, r.FILIAL, r.CONTACX, r.data, round(float(r.valor), 4), r.situacao) for r in found}

    assert flags(start) == expected
    month = dt.date(2024, 11, 1)
    assert flags(month) == {flag for flag in expected if flag[3] >= month}


def test_deviation_of_large_amounts_keeps_its_digits(spark):
    rows = [("c", "f", "a", dt.date(2024, month, 1), 1e12 + day) for month in (1, 2, 3) for day in range(4)]
    entries = spark.createDataFrame(rows, "cgc string, FILIAL string, CONTACX string, mes date, x double")
    history = {row.mes.month: row for row in anomalies.monthly_history(entries).collect()}
    assert history[1].n_hist == 0 and history[1].media_hist is None
    assert (history[3].n_hist, history[3].media_hist) == (8, 1e12 + 1.5)
    assert history[3].desvio_hist == pytest.approx(math.sqrt(1.25))
