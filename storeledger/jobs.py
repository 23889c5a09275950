"""Ready-to-run jobs: each takes a session and a source folder and returns a DataFrame.

A source folder holds one ``<table>.parquet`` per business table.  The request comes
from the session settings ``spark.storeledger.tax_id``, ``spark.storeledger.start`` and
``spark.storeledger.end`` (``spark-submit --conf spark.storeledger.start=2024-01-01``);
what is not set is chosen as a catch-up batch run would choose it:

* the tax ID is the default company's: the first branch, by branch code, that has one;
* the period is the whole history of the tables the report filters on (the earliest to
  the latest date present), found by one aggregate over those date columns;
* stored results go below the session's shared folder (``spark.checkpoint.dir``), in a
  folder of their own for the run.  ``spark.storeledger.store`` names a folder to keep
  instead: later runs with it replace, extend or resume what earlier ones stored.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.codes import code
from storeledger.operators.scope import as_date, branches
from storeledger.plans import (
    anomalies,
    baskets,
    cohorts,
    expenses,
    forecast,
    payments,
    product_classes,
    products,
    publish,
    quality,
    refresh,
    registry,
    repeated_entries,
    returns,
    sales,
    sketches,
)
from storeledger.session import store_path
from storeledger.sources import ingest
from storeledger.sources.tables import Tables, load_tables, table_path
from storeledger.streaming import reports as streaming_reports

Period = tuple[dt.date, dt.date]


def default_tax_id(t: Tables) -> str:
    """The first branch's tax ID (by branch code) among branches that have one."""
    row = branches(t.filiais).orderBy("codempresa").select("cgc").first()
    if row is None:
        raise ValueError("no branch has a tax ID")
    return row.cgc


TAX_ID_SETTING = "spark.storeledger.tax_id"
START_SETTING = "spark.storeledger.start"
END_SETTING = "spark.storeledger.end"
STORE_SETTING = "spark.storeledger.store"


def requested_tax_id(t: Tables) -> str:
    """The tax ID set for the session, which may be blank, else the default company's."""
    chosen = t.spark.conf.get(TAX_ID_SETTING, None)
    return default_tax_id(t) if chosen is None else chosen


def requested_period(t: Tables, default: Callable[[Tables], Period]) -> Period:
    """The period set for the session; an end that is not set comes from ``default``."""
    start, end = t.spark.conf.get(START_SETTING, None), t.spark.conf.get(END_SETTING, None)
    first, last = (None, None) if start and end else default(t)
    return as_date(start) if start else first, as_date(end) if end else last


def order_period(t: Tables) -> Period:
    """Earliest and latest order or invoice date of the order headers."""
    row = t.pedidoc.agg(
        F.least(F.min("datapedido"), F.min("datafatura")).alias("inicio"),
        F.greatest(F.max("datapedido"), F.max("datafatura")).alias("fim"),
    ).first()
    return row.inicio, row.fim


def ledger_period(t: Tables) -> Period:
    """Earliest and latest date of the cash ledger, receivables and bank ledger."""
    dates = (
        t.movimen.select(F.col("dt_movimento").alias("d"))
        .unionByName(t.docurec.select(F.col("dt_emissao").alias("d")))
        .unionByName(t.moviban.select(F.col("datamov").alias("d")))
    )
    row = dates.agg(F.min("d").alias("inicio"), F.max("d").alias("fim")).first()
    return row.inicio, row.fim


def latest_year(t: Tables) -> Period:
    """The calendar year of the latest order date."""
    year = t.pedidoc.agg(F.max("datapedido").alias("d")).first().d.year
    return dt.date(year, 1, 1), dt.date(year, 12, 31)


def latest_order_day(t: Tables) -> dt.date:
    """The latest order date: the dashboard's one-day view for the newest data."""
    return t.pedidoc.agg(F.max("datapedido").alias("d")).first().d


def run_folder(spark: SparkSession, name: str) -> str:
    """The job's folder in the named store, else a new one below the shared folder."""
    store = spark.conf.get(STORE_SETTING, None)
    if store:
        return f"{store.rstrip('/')}/{name}"
    return store_path(spark, f"{name}-{uuid.uuid4().hex}")


# Sales summary and its views


def sales_summary(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return sales.sales_summary(t, requested_tax_id(t), *requested_period(t, order_period))


def sales_summary_all_branches(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return sales.sales_summary_all_branches(t, *requested_period(t, order_period))


def daily_sales_summary(spark: SparkSession, source: str) -> DataFrame:
    """Computes the daily summary, stores it one partition per day, returns the stored rows."""
    t = load_tables(spark, source)
    start, end = requested_period(t, order_period)
    path = run_folder(spark, "daily_sales_summary")
    refresh.store_daily_summary(t, start, end, path)
    return refresh.daily_summary_in(spark, path, start, end)


def monthly_sales_summary(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return sales.monthly_sales_summary(t, *requested_period(t, order_period))


def payment_mix(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return sales.payment_mix(sales.sales_summary(t, requested_tax_id(t), *requested_period(t, order_period)))


def tender_mix_all_branches(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    summary = sales.sales_summary_all_branches(t, *requested_period(t, order_period))
    return sales.payment_mix(summary, ids=("cgc", "TEXTO_FILIAL"), with_text=False)


def kpi_table(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return sales.kpi_table(sales.sales_summary(t, requested_tax_id(t), *requested_period(t, order_period)))


def kpi_table_all_branches(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return sales.kpi_table(sales.sales_summary_all_branches(t, *requested_period(t, order_period)), ids=("cgc", "TEXTO_FILIAL"))


def period_over_period_sales(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return sales.period_over_period_sales(t, *requested_period(t, latest_year))


def credits_by_document(spark: SparkSession, source: str) -> DataFrame:
    return sales.credits_by_document(load_tables(spark, source).creditos)


def return_order_match(spark: SparkSession, source: str) -> DataFrame:
    return returns.return_order_match(load_tables(spark, source))


def return_chain_root(spark: SparkSession, source: str) -> DataFrame:
    return returns.return_chain_root(load_tables(spark, source))


def daily_sales_forecast(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    start, end = requested_period(t, lambda tables: (order_period(tables)[0], latest_order_day(tables)))
    return forecast.daily_sales_forecast(t, start, end)


# Product groups and products


def sales_by_group(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return products.sales_by_group(t, requested_tax_id(t), *requested_period(t, order_period))


def group_ranking(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return products.group_ranking(products.sales_by_group(t, requested_tax_id(t), *requested_period(t, order_period)))


def sales_by_group_all_branches(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return products.sales_by_group_all_branches(t, *requested_period(t, order_period))


def group_sales_by_month(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return products.group_sales_by_month(t, *requested_period(t, order_period))


def top_products(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return products.top_products(t, requested_tax_id(t), *requested_period(t, order_period))


def top_products_by_value(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return products.top_products_by_value(t, requested_tax_id(t), *requested_period(t, order_period))


def top_products_per_branch(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return products.top_products_per_branch(t, *requested_period(t, order_period))


def product_sales(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return products.product_sales(t, *requested_period(t, order_period))


def product_sales_by_month(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return products.product_sales_by_month(t, *requested_period(t, order_period))


def abc_product_classes(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return product_classes.abc_product_classes(t, *requested_period(t, order_period))


def approx_top_products(spark: SparkSession, source: str) -> DataFrame:
    return products.approx_top_products(load_tables(spark, source))


# Expenses


def expenses_by_account(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return expenses.expenses_by_account(t, requested_tax_id(t), *requested_period(t, ledger_period))


def cash_expenses(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return expenses.cash_expenses(t, requested_tax_id(t), *requested_period(t, ledger_period))


def card_fees(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return expenses.card_fees(t, requested_tax_id(t), *requested_period(t, ledger_period))


def bank_expenses(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return expenses.bank_expenses(t, requested_tax_id(t), *requested_period(t, ledger_period))


def top_expenses(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return expenses.top_expenses(expenses.expenses_by_account(t, requested_tax_id(t), *requested_period(t, ledger_period)))


def expense_statement(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return expenses.expense_statement(expenses.expenses_by_account(t, requested_tax_id(t), *requested_period(t, ledger_period)))


def expenses_all_branches(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return expenses.expenses_all_branches(t, *requested_period(t, ledger_period))


def monthly_expenses(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return expenses.monthly_expenses(t, *requested_period(t, ledger_period))


def top_expenses_per_branch(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return expenses.top_expenses_per_branch(t, *requested_period(t, ledger_period))


def expense_statement_all_branches(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return expenses.expense_statement(expenses.expenses_all_branches(t, *requested_period(t, ledger_period)), partition=("cgc",))


def sales_vs_expenses_by_branch(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    start, end = requested_period(t, order_period)
    ledger_start, ledger_end = requested_period(t, ledger_period)
    return expenses.sales_vs_expenses_by_branch(t, min(start, ledger_start), max(end, ledger_end))


def repeated_expense_entries(spark: SparkSession, source: str) -> DataFrame:
    return repeated_entries.repeated_expense_entries(load_tables(spark, source))


def expense_anomaly_detection(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return anomalies.expense_anomalies(t, *requested_period(t, ledger_period))


# Data checks


def order_key_duplicates(spark: SparkSession, source: str) -> DataFrame:
    return quality.order_key_duplicates(load_tables(spark, source))


def unsettled_invoiced_orders(spark: SparkSession, source: str) -> DataFrame:
    return quality.unsettled_invoiced_orders(load_tables(spark, source))


def multi_settlement_orders(spark: SparkSession, source: str) -> DataFrame:
    return quality.multi_settlement_orders(load_tables(spark, source))


def credit_fanout_documents(spark: SparkSession, source: str) -> DataFrame:
    return quality.credit_fanout_documents(load_tables(spark, source))


def unknown_product_lines(spark: SparkSession, source: str) -> DataFrame:
    return quality.unknown_product_lines(load_tables(spark, source))


def orphan_order_lines(spark: SparkSession, source: str) -> DataFrame:
    return quality.orphan_order_lines(load_tables(spark, source))


def unknown_operation_orders(spark: SparkSession, source: str) -> DataFrame:
    return quality.unknown_operation_orders(load_tables(spark, source))


def ledger_unknown_accounts(spark: SparkSession, source: str) -> DataFrame:
    return quality.ledger_unknown_accounts(load_tables(spark, source))


def card_receivables_without_account(spark: SparkSession, source: str) -> DataFrame:
    return quality.card_receivables_without_account(load_tables(spark, source))


def invoice_date_anomalies(spark: SparkSession, source: str) -> DataFrame:
    return quality.invoice_date_anomalies(load_tables(spark, source))


# Sketches


def approx_ticket_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return sketches.approx_ticket_quantiles(load_tables(spark, source))


def approx_distinct_customers(spark: SparkSession, source: str) -> DataFrame:
    return sketches.approx_distinct_customers(load_tables(spark, source))


# Ingest, storage and refresh


def load_business_tables(spark: SparkSession, source: str) -> DataFrame:
    """Ingests the twelve extracts of the order, settlement, credit and ledger system."""
    return ingest.load_business_tables(spark, source, run_folder(spark, f"tables-{uuid.uuid4().hex}"), ingest.EXTRACT_TABLES)


def report_bundle(spark: SparkSession, source: str) -> DataFrame:
    """The four reports for every tax ID of the branch table, whole history, stored."""
    t = load_tables(spark, source)
    start, end = requested_period(t, order_period)
    every_tax_id = branches(t.filiais).select("cgc")
    return refresh.report_bundle(t, every_tax_id, start, end, run_folder(spark, "report_bundle"))


def cached_report_lookup(spark: SparkSession, source: str) -> DataFrame:
    """A first request computes and stores the summary; the repeat is answered from storage."""
    t = load_tables(spark, source)
    tax_id = requested_tax_id(t)
    start, end = requested_period(t, order_period)
    path = f"{run_folder(spark, 'report_bundle')}/vendas"
    refresh.cached_sales_summary(t, path, tax_id, start, end)
    return refresh.cached_sales_summary(load_tables(spark, source), path, tax_id, start, end)


def daily_summary_backfill(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    start, end = requested_period(t, order_period)
    return refresh.backfill_daily_summary(t, start, end, run_folder(spark, "daily_backfill"))


# Streaming


def every_date(t: Tables) -> Period:
    """Open ends, of four digits as Spark reads them: files that arrive later may hold any date."""
    return dt.date(1000, 1, 1), dt.date.max


def stream_folder(spark: SparkSession, name: str) -> str:
    """A stream's folder, one for each period asked for: files read for one are news to another."""
    period = "_".join(spark.conf.get(setting, None) or "open" for setting in (START_SETTING, END_SETTING))
    return f"{run_folder(spark, name)}/{period}"


def streaming_daily_sales(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    folder = stream_folder(spark, "stream_daily_sales")
    return streaming_reports.daily_sales(t, source, *requested_period(t, every_date), f"{folder}/result", f"{folder}/checkpoint")


def streaming_expenses_by_account(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    folder = stream_folder(spark, "stream_expenses")
    return streaming_reports.monthly_expenses(t, source, *requested_period(t, every_date), f"{folder}/result", f"{folder}/checkpoint")


def streaming_product_sales(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    folder = stream_folder(spark, "stream_products")
    return streaming_reports.monthly_product_sales(t, source, *requested_period(t, every_date), f"{folder}/result", f"{folder}/checkpoint")


# Reconciliation and credit


def sales_by_operation(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return sales.sales_by_operation(t, *requested_period(t, order_period))


def reconcile_order_payments(spark: SparkSession, source: str) -> DataFrame:
    return payments.reconcile_order_payments(load_tables(spark, source))


def customer_credit_balance(spark: SparkSession, source: str) -> DataFrame:
    return sales.customer_credit_balance(load_tables(spark, source))


# Customers and users


def customer_retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    return cohorts.customer_retention_cohorts(load_tables(spark, source))


def apply_registry_changes(spark: SparkSession, source: str) -> DataFrame:
    """Applies the logged changes to the user registry and writes it as a new snapshot.

    Log rows that are neither a change nor a report request are set aside beside it.
    """
    users, log = (spark.read.parquet(table_path(source, name)) for name in ("usuarios", "solicitacoes"))
    changed = registry.apply_user_changes(users, log)
    return registry.write_changed(changed, log, run_folder(spark, f"users-{uuid.uuid4().hex}"), (registry.REPORT_REQUEST,))


# Baskets and publication


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return baskets.products_bought_together(t, *requested_period(t, order_period))


def publish_reportable_tables(spark: SparkSession, source: str) -> DataFrame:
    """Publishes the fact rows that reports can use and sets the others aside, by reason."""
    t = load_tables(spark, source)
    return publish.publish_reportable_tables(t, run_folder(spark, f"published-{uuid.uuid4().hex}"))


def answer_report_requests(spark: SparkSession, source: str) -> DataFrame:
    """Answers every logged report request, each distinct one computed once.

    ``situacao`` tells requests answered, repeated, and denied because the user has no such
    company.
    """
    t = load_tables(spark, source)
    users, companies, log = (spark.read.parquet(table_path(source, name)) for name in ("usuarios", "empresas", "solicitacoes"))
    registries = (table.withColumnRenamed("posicao", "pos") for table in (users, companies))
    asked = registry.requested_reports(log, *registries, latest_order_day(t)).withColumn("cgc", code("cnpj"))
    allowed = asked.where("cnpj IS NOT NULL")
    totals = refresh.answer_requests(t, allowed, run_folder(spark, "report_bundle"))
    first = allowed.groupBy("cnpj", "inicio", "fim").agg(F.min("id").alias("_primeiro"))
    denied, repeated = F.col("cnpj").isNull(), F.col("id") > F.col("_primeiro")
    return (
        asked.join(first, ["cnpj", "inicio", "fim"], "left")
        .join(totals, refresh.REQUEST_KEYS, "left")
        .select(
            "id",
            "cnpj",
            "inicio",
            "fim",
            F.when(denied, "negada").when(repeated, "repetida").otherwise("respondida").alias("situacao"),
            "vendas",
            "despesas",
        )
    )
