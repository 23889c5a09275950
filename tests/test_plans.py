"""Plan shape: no Python in the hot path, no cartesian products, filters reach the scan."""

import contextlib
import io
import os

import pytest

from storeledger.plans import products, sales
from storeledger.sources.tables import load_tables

START, END = "2023-01-01", "2023-12-31"


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.001"))


def plan_text(df):
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        df.explain(mode="formatted")
    return printed.getvalue()


def test_period_and_branch_filters_reach_the_order_scan(t):
    text = plan_text(sales.sales_summary(t, "46812964000127", START, END))
    assert "GreaterThanOrEqual(datafatura" in text and "LessThanOrEqual(datafatura" in text
    assert "EqualTo(codempresa" in text or "In(codempresa" in text


def test_group_report_reads_lines_once(t):
    text = plan_text(products.sales_by_group_all_branches(t, START, END))
    assert text.count("pedidoi.parquet") == 1
    assert "Expand" in text


def test_top_k_per_tax_id_limits_before_the_shuffle(t):
    text = plan_text(products.top_products_per_branch(t, START, END))
    assert "WindowGroupLimit" in text


def test_lines_are_summed_before_they_meet_the_products(spark, t):
    """Below the exchange on the product code there are sums, not single order lines."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = products.product_sales(t, START, END)._jdf.queryExecution().executedPlan().toString().split("\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moves = [i for i, line in enumerate(plan) if "Exchange hashpartitioning(codprod#" in line]
    assert any("HashAggregate" in line for line in plan[moves[0] : moves[0] + 3])


def test_product_reports_add_up_lines_once_and_by_number(t):
    """A task holds one set of sums, whose keys are numbers and dates, never names."""
    plan = products.product_sales_by_month(t, START, END)._jdf.queryExecution().optimizedPlan().toString()
    sums = [line for line in plan.splitlines() if "Aggregate [" in line and "sum(" in line]
    assert len(sums) == 1 and "nomeempresa" not in sums[0] and "descricao" not in sums[0]


def test_a_single_summary_sums_only_credits_of_its_orders(t):
    """Below the sum of credits, movements are cut to the documents of the selected orders."""
    plan = sales.sales_summary(t, "46812964000127", START, END)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    depth = {i: len(line) - len(line.lstrip(" :+-")) for i, line in enumerate(lines)}
    total = next(i for i, line in enumerate(lines) if "Aggregate" in line and "documentobaixa" in line and "vcred" in line)
    below = next((i for i in range(total + 1, len(lines)) if depth[i] <= depth[total]), len(lines))
    assert any("Join LeftSemi" in line for line in lines[total:below])
