"""Ready-to-run jobs take their request from the session settings when given."""

import datetime as dt
import os

import pytest

from storeledger import jobs
from storeledger.plans import expenses, sales
from storeledger.sources.tables import load_tables


def test_jobs_use_the_request_settings(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    t = load_tables(spark, source)
    tax = sorted(r.cgc for r in jobs.branches(t.filiais).select("cgc").distinct().collect())[-1]
    settings = {jobs.TAX_ID_SETTING: tax, jobs.START_SETTING: "2023-02-01", jobs.END_SETTING: "2023-02-28"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        summary = jobs.sales_summary(spark, source).collect()
        costs = jobs.expenses_by_account(spark, source).collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert sorted(summary) == sorted(sales.sales_summary(t, tax, "2023-02-01", "2023-02-28").collect())
    assert sorted(costs) == sorted(expenses.expenses_by_account(t, tax, "2023-02-01", "2023-02-28").collect())


def test_defaults_are_the_first_branch_and_the_whole_history(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    first = t.filiais.where("cgc IS NOT NULL").orderBy("codempresa").first().cgc.rstrip(" ")
    assert jobs.requested_tax_id(t) == first
    start, end = jobs.requested_period(t, jobs.order_period)
    dates = t.pedidoc.selectExpr("min(least(datapedido, coalesce(datafatura, datapedido))) AS a", "max(greatest(datapedido, coalesce(datafatura, datapedido))) AS b").first()
    assert (start, end) == (dates.a, dates.b)


def test_one_end_of_the_period_and_a_blank_tax_id_count(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    start, end = jobs.order_period(t)
    chosen = {jobs.START_SETTING: "2024-12-01", jobs.TAX_ID_SETTING: ""}
    for key, value in chosen.items():
        spark.conf.set(key, value)
    try:
        assert jobs.requested_period(t, jobs.order_period) == (dt.date(2024, 12, 1), end)
        assert jobs.requested_tax_id(t) == ""
    finally:
        for key in chosen:
            spark.conf.unset(key)


def test_a_missing_column_is_an_error(spark, data_dir, scratch):
    source = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    source.cdoperc.drop("devvenda").write.parquet(f"{scratch}/cdoperc.parquet")
    with pytest.raises(ValueError, match="devvenda"):
        load_tables(spark, scratch)["cdoperc"]


def in_two_periods(spark, source, store, job):
    """A job's rows for 1-10 and for 11-20 January with one named store."""
    spark.conf.set(jobs.STORE_SETTING, store)
    found = []
    try:
        for start, end in (("2024-01-01", "2024-01-10"), ("2024-01-11", "2024-01-20")):
            spark.conf.set(jobs.START_SETTING, start)
            spark.conf.set(jobs.END_SETTING, end)
            found.append(sorted(getattr(jobs, job)(spark, source).collect()))
    finally:
        for key in (jobs.STORE_SETTING, jobs.START_SETTING, jobs.END_SETTING):
            spark.conf.unset(key)
    return found
