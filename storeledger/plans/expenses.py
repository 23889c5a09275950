"""Consolidated expenses per branch and account.

Three arms, each summed on its own before they are combined:

* cash: hand-entered cash-ledger entries booked to a reportable debit account;
* card fees: the fee withheld on receivables tied to a card agreement, booked to the
  agreement's account (any flags); a subtotal survives only if it is positive;
* bank: hand-entered bank-ledger entries booked to a reportable debit account, leaving
  out transfers between accounts.  Only this arm reads a branch's missing tax ID as
  ``''``, so the tax ID ``''`` selects the bank expenses of branches without one.

Amounts are never rounded.  Every report carries the tax ID ``cgc`` in its key; the
single-tax-ID form filters the branch table first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from storeledger.functions.codes import code, money4, month_start
from storeledger.functions.predicates import (
    card_receivable,
    entered_by_hand,
    outside_transfer_accounts,
    reportable_debit_account,
)
from storeledger.functions.formats import account_label, brl
from storeledger.operators.ranking import rank_rows, top_k
from storeledger.operators.scope import DateLike, branches, for_tax_id, in_period
from storeledger.plans.sales import sales_summary_all_branches
from storeledger.sources.tables import Tables

EXPENSE_KEY = ["cgc", "FILIAL", "CONTACX", "DESCRICAO"]
REPORT_SCHEMA = StructType(
    [*(StructField(name, StringType()) for name in EXPENSE_KEY[1:]), StructField("TOTAL", DecimalType(38, 4))]
)


def _accounts(pcontas: DataFrame, reportable_debit: bool) -> DataFrame:
    accounts = pcontas
    if reportable_debit:
        accounts = accounts.where(reportable_debit_account())
    return accounts.select(
        code("contacx").alias("conta"), F.col("contacx").alias("CONTACX"), F.col("descricao").alias("DESCRICAO")
    )


def _branch_names(filiais: DataFrame, tax_id: str | None, blank_for_null: bool = False) -> DataFrame:
    return branches(filiais, tax_id, blank_for_null).select(
        "codempresa", "cgc", F.col("nomeempresa").alias("FILIAL")
    )


def cash_rows(t: Tables, start: DateLike, end: DateLike, tax_id: str | None = None) -> DataFrame:
    """Hand-entered cash-ledger entries of the period on reportable debit accounts."""
    entries = t.movimen.where(entered_by_hand() & in_period("dt_movimento", start, end)).select(
        "codempresa", code("contacx").alias("conta"), "dt_movimento", F.col("valormov").alias("valor"), "historico"
    )
    return (
        entries.join(_branch_names(t.filiais, tax_id), "codempresa")
        .join(_accounts(t.pcontas, True), "conta")
        .withColumnRenamed("dt_movimento", "data")
    )


def card_fee_rows(t: Tables, start: DateLike, end: DateLike, tax_id: str | None = None) -> DataFrame:
    """Fees withheld on card receivables of the period, NULL fee read as 0."""
    receivables = t.docurec.where(card_receivable() & in_period("dt_emissao", start, end)).select(
        "codempresa", "codvinculo", F.col("dt_emissao").alias("data"), F.coalesce("valordesc", F.lit(0)).alias("valor")
    )
    agreements = t.cartcon.select(F.col("codigo").alias("codvinculo"), code("contacxaretencao").alias("conta"))
    return (
        receivables.join(_branch_names(t.filiais, tax_id), "codempresa")
        .join(agreements, "codvinculo")
        .join(_accounts(t.pcontas, False), "conta")
    )


def bank_rows(t: Tables, start: DateLike, end: DateLike, tax_id: str | None = None) -> DataFrame:
    """Hand-entered bank-ledger entries of the period, transfers between accounts left out."""
    entries = t.moviban.where(
        outside_transfer_accounts("cc") & entered_by_hand() & in_period("datamov", start, end)
    ).select(
        F.col("codempresaorigem").alias("codempresa"),
        code("cc").alias("conta"),
        F.col("datamov").alias("data"),
        F.col("valormov").alias("valor"),
        "historico",
    )
    return entries.join(_branch_names(t.filiais, tax_id, blank_for_null=True), "codempresa").join(
        _accounts(t.pcontas, True), "conta"
    )


def _sum_arm(rows: DataFrame, extra: Sequence[str], positive_only: bool = False) -> DataFrame:
    if "mes" in extra:
        rows = rows.withColumn("mes", month_start("data"))
    summed = rows.groupBy(*EXPENSE_KEY[:1], *extra, *EXPENSE_KEY[1:]).agg(F.sum("valor").alias("TOTAL"))
    if positive_only:
        summed = summed.where(F.col("TOTAL") > 0)
    return summed.select("cgc", *extra, *EXPENSE_KEY[1:], money4("TOTAL").alias("TOTAL"))


def cash_expenses_all(t: Tables, start: DateLike, end: DateLike, tax_id: str | None = None, extra: Sequence[str] = ()) -> DataFrame:
    return _sum_arm(cash_rows(t, start, end, tax_id), extra)


def card_fees_all(t: Tables, start: DateLike, end: DateLike, tax_id: str | None = None, extra: Sequence[str] = ()) -> DataFrame:
    return _sum_arm(card_fee_rows(t, start, end, tax_id), extra, positive_only=True)


def bank_expenses_all(t: Tables, start: DateLike, end: DateLike, tax_id: str | None = None, extra: Sequence[str] = ()) -> DataFrame:
    return _sum_arm(bank_rows(t, start, end, tax_id), extra)


def consolidate(arms: Sequence[DataFrame], extra: Sequence[str] = ()) -> DataFrame:
    """Adds the arm subtotals per key: each arm is already aggregated, so little is shuffled."""
    union = arms[0]
    for arm in arms[1:]:
        union = union.unionByName(arm)
    keys = ["cgc", *extra, *EXPENSE_KEY[1:]]
    return union.groupBy(*keys).agg(money4(F.sum("TOTAL")).alias("TOTAL"))


def expenses_all_branches(t: Tables, start: DateLike, end: DateLike, tax_id: str | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Consolidated expenses per (cgc, branch, account) for every tax ID, ``''`` included."""
    arms = [
        cash_expenses_all(t, start, end, tax_id, extra),
        card_fees_all(t, start, end, tax_id, extra),
        bank_expenses_all(t, start, end, tax_id, extra),
    ]
    return consolidate(arms, extra)


def expenses_by_account(t: Tables, tax_id: str, start: DateLike, end: DateLike) -> DataFrame:
    """Consolidated expenses per branch and account for one tax ID (``''``: branches without one)."""
    return expenses_all_branches(for_tax_id(t, tax_id), start, end, tax_id).drop("cgc")


def cash_expenses(t: Tables, tax_id: str, start: DateLike, end: DateLike) -> DataFrame:
    return cash_expenses_all(for_tax_id(t, tax_id), start, end, tax_id).drop("cgc")


def card_fees(t: Tables, tax_id: str, start: DateLike, end: DateLike) -> DataFrame:
    return card_fees_all(for_tax_id(t, tax_id), start, end, tax_id).drop("cgc")


def bank_expenses(t: Tables, tax_id: str, start: DateLike, end: DateLike) -> DataFrame:
    return bank_expenses_all(for_tax_id(t, tax_id), start, end, tax_id).drop("cgc")


def monthly_expenses(t: Tables, start: DateLike, end: DateLike) -> DataFrame:
    """Consolidated expenses per tax ID, calendar month, branch and account.

    The positive-fee rule applies to each month's card-fee subtotal.
    """
    return expenses_all_branches(t, start, end, extra=("mes",))


def expense_order() -> list:
    """Total descending (NULL last), then account code, then branch."""
    return [F.desc_nulls_last("TOTAL"), F.asc("CONTACX"), F.asc("FILIAL")]


def top_expenses(expenses: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` largest accounts, labelled ``description (code)``, with currency text."""
    return top_k(expenses, expense_order(), k).select(
        "RANK",
        "FILIAL",
        "CONTACX",
        "DESCRICAO",
        "TOTAL",
        account_label("DESCRICAO", "CONTACX").alias("label"),
        brl("TOTAL").alias("texto"),
    )


def top_expenses_per_branch(t: Tables, start: DateLike, end: DateLike, k: int = 15) -> DataFrame:
    """The ``k`` largest accounts of every tax ID, ranks restarting per tax ID."""
    ranked = rank_rows(expenses_all_branches(t, start, end), expense_order(), partition_by=["cgc"], k=k)
    return ranked.select(
        "cgc", "RANK", "FILIAL", "CONTACX", "DESCRICAO", "TOTAL", account_label("DESCRICAO", "CONTACX").alias("label")
    )


def expense_statement(expenses: DataFrame, partition: Sequence[str] = ()) -> DataFrame:
    """Every account, sorted by amount, renamed for display, amount as currency text."""
    ranked = rank_rows(expenses, expense_order(), partition_by=list(partition))
    return ranked.select(
        *partition,
        "RANK",
        "FILIAL",
        F.col("CONTACX").alias("Conta"),
        F.col("DESCRICAO").alias("Descricao"),
        brl("TOTAL").alias("Valor"),
    )


def sales_vs_expenses_by_branch(t: Tables, start: DateLike, end: DateLike) -> DataFrame:
    """Net branch sales beside total expenses per (tax ID, branch name), full outer match."""
    sales = sales_summary_all_branches(t, start, end).select(
        "cgc", F.col("TEXTO_FILIAL").alias("FILIAL"), F.col("VALOR_VENDASFILIAL").alias("vendas")
    )
    costs = (
        expenses_all_branches(t, start, end)
        .groupBy("cgc", "FILIAL")
        .agg(money4(F.sum("TOTAL")).alias("despesas"))
        .select(F.col("cgc").alias("cgc_d"), F.col("FILIAL").alias("filial_d"), "despesas")
    )
    matched = sales.join(
        costs, (sales["cgc"] == costs["cgc_d"]) & sales["FILIAL"].eqNullSafe(costs["filial_d"]), "full_outer"
    )
    return matched.select(
        F.coalesce("cgc", "cgc_d").alias("cgc"),
        F.when(F.col("cgc").isNotNull(), F.col("FILIAL")).otherwise(F.col("filial_d")).alias("FILIAL"),
        "vendas",
        "despesas",
        money4(F.col("vendas") - F.col("despesas")).alias("resultado"),
    )


ARM_ROW_COLUMNS = ["cgc", "FILIAL", "CONTACX", "DESCRICAO", "data", "valor"]
CARD_ARM = "cartao"


def expense_arm_rows(t: Tables, start: DateLike, end: DateLike, tax_id: str | None = None) -> DataFrame:
    """The rows of all three arms in one table, each tagged with its arm."""
    return (
        cash_rows(t, start, end, tax_id).select(*ARM_ROW_COLUMNS, F.lit("caixa").alias("arm"))
        .unionByName(card_fee_rows(t, start, end, tax_id).select(*ARM_ROW_COLUMNS, F.lit(CARD_ARM).alias("arm")))
        .unionByName(bank_rows(t, start, end, tax_id).select(*ARM_ROW_COLUMNS, F.lit("banco").alias("arm")))
    )


def arm_totals(arm_rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Subtotal per arm and key: one aggregation for all three arms."""
    if "mes" in extra:
        arm_rows = arm_rows.withColumn("mes", month_start("data"))
    return arm_rows.groupBy("cgc", *extra, *EXPENSE_KEY[1:], "arm").agg(F.sum("valor").alias("TOTAL"))


def consolidate_arm_totals(totals: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Drops non-positive card-fee subtotals, then adds the arms per key."""
    kept = totals.where((F.col("arm") != CARD_ARM) | (F.col("TOTAL") > 0))
    return kept.groupBy("cgc", *extra, *EXPENSE_KEY[1:]).agg(money4(F.sum("TOTAL")).alias("TOTAL"))
