"""Many requests answered from sums by day, logged requests, and companies of several sources."""

import datetime as dt
import os

import pytest
from storeledger.compare import multiset
from storeledger.operators.scope import branches
from storeledger.plans import periods
from storeledger.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.001"))


def day(text):
    return dt.date.fromisoformat(text)


def test_periods_are_cut_into_months_and_days(spark):
    asked = [("2024-01-31", "2024-04-02"), ("2024-02-01", "2024-02-29"), ("2024-05-03", "2024-05-04"), ("2024-05-04", "2024-05-03"), ("2023-12-01", "2024-01-01")]
    rows = spark.createDataFrame([(str(i), day(a), day(b)) for i, (a, b) in enumerate(asked)], "cgc string, inicio date, fim date")
    found = {}
    for row in periods.calendar_pieces(rows).collect():
        found.setdefault(int(row.cgc), set()).add((row.grao, str(row.data)))
    assert found == {
        0: {("dia", "2024-01-31"), ("mes", "2024-02-01"), ("mes", "2024-03-01"), ("dia", "2024-04-01"), ("dia", "2024-04-02")},
        1: {("mes", "2024-02-01")},
        2: {("dia", "2024-05-03"), ("dia", "2024-05-04")},
        4: {("mes", "2023-12-01"), ("dia", "2024-01-01")},
    }


def test_only_best_sellers_of_a_request_are_moved(spark, t, monkeypatch):
    taxes = [row.cgc for row in branches(t.filiais).select("cgc").distinct().collect()]
    asked = [(tax, day("2023-01-15"), day(end)) for tax in taxes for end in ("2023-01-15", "2023-03-02", "2024-06-30")]
    requests = spark.createDataFrame(asked, "cgc string, inicio date, fim date")
    expected = multiset(periods.reports_for_requests(t, requests)["produtos"]().collect())
    monkeypatch.setattr(periods, "TASK_SUMS", 1000)
    monkeypatch.setattr(periods, "SENT_PIECES", 400)
    report = periods.reports_for_requests(t, requests)["produtos"]()
    plan = report._jdf.queryExecution().executedPlan().toString().splitlines()
    cut = max(i for i, line in enumerate(plan) if "WindowGroupLimit" in line)
    met = next(i for i, line in enumerate(plan) if "BroadcastHashJoin" in line and "grao#" in line)
    assert cut < met and not any("Exchange" in line for line in plan[cut:met])
    assert expected and multiset(report.collect()) == expected
