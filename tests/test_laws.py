"""Laws between reports: many tax IDs equal single calls, splits change nothing, parts add up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storeledger import jobs
from storeledger.plans import expenses, products, sales
from storeledger.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def period(t):
    return jobs.order_period(t)


def tax_ids(t):
    return [r.cgc for r in t.filiais.select(F.rtrim("cgc").alias("cgc")).where("cgc IS NOT NULL").distinct().collect()]


def test_summary_all_branches_equals_single_calls(t, period):
    every = sales.sales_summary_all_branches(t, *period).cache()
    for tax in tax_ids(t)[:6]:
        single = sorted(sales.sales_summary(t, tax, *period).collect())
        assert single == sorted(every.where(F.col("cgc") == tax).drop("cgc").collect())


def test_groups_and_products_all_branches_equal_single_calls(t, period):
    groups = products.sales_by_group_all_branches(t, *period).cache()
    tops = products.top_products_per_branch(t, *period).cache()
    for tax in tax_ids(t)[:4]:
        assert sorted(products.sales_by_group(t, tax, *period).collect()) == sorted(
            groups.where(F.col("cgc") == tax).drop("cgc").collect()
        )
        assert sorted(products.top_products(t, tax, *period).collect()) == sorted(
            tops.where(F.col("cgc") == tax).drop("cgc").collect()
        )


def test_expenses_all_branches_equal_single_calls_blank_included(t):
    start, end = jobs.ledger_period(t)
    every = expenses.expenses_all_branches(t, start, end).cache()
    for tax in [*tax_ids(t)[:4], ""]:
        assert sorted(expenses.expenses_by_account(t, tax, start, end).collect()) == sorted(
            every.where(F.col("cgc") == tax).drop("cgc").collect()
        )


def test_daily_summary_days_equal_one_day_summaries(t):
    daily = sales.daily_sales_summary(t, "2023-03-01", "2023-03-03").cache()
    for day in (dt.date(2023, 3, 1), dt.date(2023, 3, 2), dt.date(2023, 3, 3)):
        one = sales.sales_summary_all_branches(t, day, day).collect()
        assert sorted(one) == sorted(daily.where(F.col("dia") == day).drop("dia").collect())


def test_monthly_product_sales_add_up_to_the_period(t, period):
    """Monthly rounded values add up to the period's, within half a cent per month."""
    keys = ["cgc", "TEXTO_NOMEEMPRESA", "codprod"]
    monthly = products.product_sales_by_month(t, *period).groupBy(*keys).agg(
        F.sum("QUANTIDADE_VENDIDA").alias("q"), F.count(F.lit(1)).alias("meses")
    )
    whole = products.product_sales(t, *period).select(*keys, "QUANTIDADE_VENDIDA")
    assert whole.select(*keys).exceptAll(monthly.select(*keys)).count() == 0
    assert monthly.select(*keys).exceptAll(whole.select(*keys)).count() == 0
    joined = whole.join(monthly, keys)
    assert joined.where(F.col("q").isNull() != F.col("QUANTIDADE_VENDIDA").isNull()).count() == 0
    off = joined.where(F.abs(F.col("q") - F.col("QUANTIDADE_VENDIDA")) > F.col("meses") * 0.005 + 0.005)
    assert off.count() == 0


def test_repartitioning_inputs_changes_nothing(t, period):
    shuffled = t.replace(pedidoc=t.pedidoc.repartition(7), encefat=t.encefat.repartition(3))
    assert sorted(sales.sales_summary_all_branches(t, *period).collect()) == sorted(
        sales.sales_summary_all_branches(shuffled, *period).collect()
    )


def test_top_products_by_value_is_inside_the_quantity_pool(t, period):
    tax = jobs.default_tax_id(t)
    pool = {r.codprod for r in products.top_products(t, tax, *period).collect()}
    by_value = products.top_products_by_value(t, tax, *period).collect()
    assert {r.codprod for r in by_value} <= pool
    assert [r.RANK for r in by_value] == sorted(r.RANK for r in by_value)


def test_operations_add_up_to_the_summary_total(t, period):
    by_operation = sales.sales_by_operation(t, *period).groupBy("cgc", "TEXTO_FILIAL").agg(F.sum("valor").alias("v"))
    summary = sales.sales_summary_all_branches(t, *period).select("cgc", "TEXTO_FILIAL", "VALOR_TOTALVENDAS")
    joined = summary.join(by_operation, ["cgc", "TEXTO_FILIAL"], "full_outer").collect()
    assert joined and all(r.v == r.VALOR_TOTALVENDAS for r in joined)


def test_credit_balance_is_issued_minus_applied(t):
    rows = sales.customer_credit_balance(t).collect()
    assert rows
    for r in rows:
        assert r.saldo == (r.emitido or 0) - (r.aproveitado or 0)
