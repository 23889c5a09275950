"""Streaming reports: files arriving in batches, late rows, restarts from the checkpoint."""

import os

import pytest

from storeledger import jobs
from storeledger.plans import expenses, sales
from storeledger.sources.schemas import SCHEMAS
from storeledger.sources.tables import load_tables, read_table
from storeledger.streaming import reports


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _split_into_files(spark, source, name, folder, parts):
    """Writes a table as several files in arrival order; newest rows first, so older ones arrive late."""
    table = read_table(spark, source, name)
    ordered = table.orderBy(table.columns[4], ascending=False).collect()
    size = len(ordered) // parts + 1
    for i in range(parts):
        chunk = ordered[i * size : (i + 1) * size]
        spark.createDataFrame(chunk, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_daily_sales_stream_restarts_without_loss_or_double_count(spark, source, scratch):
    t = load_tables(spark, source)
    start, end = jobs.order_period(t)
    landing = f"{scratch}/landing"
    _split_into_files(spark, source, "encefat", landing, 2)
    spark.read.parquet(f"{landing}/encefat.parquet").write.parquet(f"{landing}/encefat.parquet.old")  # no part of the table
    sink, checkpoint = f"{scratch}/sink", f"{scratch}/checkpoint"
    reports.daily_sales(t, landing, start, end, sink, checkpoint)
    # More files arrive (late settlements among them); the query restarts from its checkpoint.
    _split_into_files(spark, source, "encefat", f"{scratch}/more", 1)
    extra = spark.read.parquet(f"{scratch}/more/encefat.parquet")
    extra.write.mode("append").parquet(f"{landing}/encefat.parquet")
    result = reports.daily_sales(t, landing, start, end, sink, checkpoint)
    doubled = t.replace(encefat=t.encefat.unionByName(t.encefat))
    expected = sales.daily_sales_summary(doubled, start, end)
    assert sorted(result.collect()) == sorted(expected.select(result.columns).collect())


def test_monthly_expenses_stream_applies_fee_rule_to_final_totals(spark, source, scratch):
    t = load_tables(spark, source)
    start, end = jobs.ledger_period(t)
    result = reports.monthly_expenses(t, source, start, end, f"{scratch}/s", f"{scratch}/c")
    expected = expenses.monthly_expenses(t, start, end)
    assert sorted(result.collect()) == sorted(expected.select(result.columns).collect())
