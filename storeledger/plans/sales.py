"""The branch sales summary and the views built on it.

The summary counts **settlements**, not orders: each invoiced sale or return is paired
with every settlement row sharing its order key (an order without one drops out, one
settled twice counts twice), and each pair repeats once per applied-credit group that
matches it.  Returns are negated in the total and the count only; transfers between
branches are kept in the total but taken out of the count, the branch sales and the
average ticket.

Every report here is written for many tax IDs at once: the grouping key always carries the
branch's trimmed tax ID ``cgc``, and the single-tax-ID form is the same plan with the
branch table filtered first, so no branch's rows are read past the branch join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from storeledger.functions.codes import code, exact_ratio2, money4, month_start, round2
from storeledger.functions.predicates import (
    applied_credit,
    credit_document_type,
    invoiced,
    is_transfer,
    return_sign,
    sale_or_return,
)
from storeledger.functions.formats import brl, count_text, tender_text
from storeledger.operators.reshape import ordered_unpivot
from storeledger.operators.scope import DateLike, as_date, branches, for_tax_id, in_period
from storeledger.sources.tables import Tables

SUMMARY_COLUMNS = [
    "TEXTO_FILIAL",
    "VALOR_TOTALVENDAS",
    "DATA_DATAINICIAL",
    "DATA_DATAFINAL",
    "TEXTO_QUANTIDADEVENDAS",
    "VALOR_TRANSFERENCIA",
    "TEXTO_QUANTTRANSFERENCIA",
    "VALOR_VENDASFILIAL",
    "VALOR_TICKETMEDIO",
    "VALOR_VENDADINHEIRO",
    "VALOR_VENDACHEQUE",
    "VALOR_VENDARECEBER",
    "VALOR_VENDATEF",
    "VALOR_VENDAPOS",
    "VALOR_CREDITOAPROVEITADO",
]

MONEY2 = DecimalType(38, 2)
COUNT = LongType()
SUMMARY_SCHEMA = StructType(
    [
        StructField("TEXTO_FILIAL", StringType()),
        StructField("VALOR_TOTALVENDAS", MONEY2),
        StructField("DATA_DATAINICIAL", DateType()),
        StructField("DATA_DATAFINAL", DateType()),
        StructField("TEXTO_QUANTIDADEVENDAS", COUNT),
        StructField("VALOR_TRANSFERENCIA", MONEY2),
        StructField("TEXTO_QUANTTRANSFERENCIA", COUNT),
        StructField("VALOR_VENDASFILIAL", MONEY2),
        StructField("VALOR_TICKETMEDIO", MONEY2),
        StructField("VALOR_VENDADINHEIRO", MONEY2),
        StructField("VALOR_VENDACHEQUE", MONEY2),
        StructField("VALOR_VENDARECEBER", MONEY2),
        StructField("VALOR_VENDATEF", MONEY2),
        StructField("VALOR_VENDAPOS", MONEY2),
        StructField("VALOR_CREDITOAPROVEITADO", MONEY2),
    ]
)
assert [f.name for f in SUMMARY_SCHEMA.fields] == SUMMARY_COLUMNS

# Payment methods of the payment chart, in display order, with the summary column each shows.
TENDERS = [
    ("Dinheiro", "VALOR_VENDADINHEIRO"),
    ("TEF", "VALOR_VENDATEF"),
    ("POS", "VALOR_VENDAPOS"),
    ("Cheque", "VALOR_VENDACHEQUE"),
    ("A Receber", "VALOR_VENDARECEBER"),
    ("Crédito", "VALOR_CREDITOAPROVEITADO"),
]

# Headline metric cards, in display order, with the summary column each shows.
KPIS = [
    ("Vendas Totais", "VALOR_TOTALVENDAS"),
    ("Ticket Médio", "VALOR_TICKETMEDIO"),
    ("Qtd. Vendas", "TEXTO_QUANTIDADEVENDAS"),
    ("Vendas Dinheiro", "VALOR_VENDADINHEIRO"),
    ("Vendas TEF", "VALOR_VENDATEF"),
    ("Vendas POS", "VALOR_VENDAPOS"),
    ("Vendas Cheque", "VALOR_VENDACHEQUE"),
    ("Vendas a Receber", "VALOR_VENDARECEBER"),
    ("Crédito Aproveitado", "VALOR_CREDITOAPROVEITADO"),
]
KPI_COUNT_METRIC = "Qtd. Vendas"

SETTLEMENT_KEY = ["codempresa", "tipopedido", "codpedido", "codcliente"]


def credits_by_document(creditos: DataFrame) -> DataFrame:
    """Applied credit (type ``'M'``) per document, date, stored document type, customer and branch.

    ``vcred`` is the sum of the movements, ``movimentos`` their number; repeated rows count.
    Summing happens before any join, so several movements of one document match a
    settlement as one group.
    """
    keys = ["documentobaixa", "datamovimento", "tipodocumentobaixa", "codcliente", "codempresa"]
    return (
        creditos.where(applied_credit())
        .groupBy(*keys)
        .agg(F.sum("valormovimento").alias("vcred"), F.count(F.lit(1)).alias("movimentos"))
        .select(*keys, money4("vcred").alias("vcred"), "movimentos")
    )


def credit_match_keys(credit_groups: DataFrame) -> DataFrame:
    """Credit groups keyed the way settlements look them up.

    The lookup ignores the branch and reads document type ``'OS'`` as ``'65'``, so one
    settlement can match groups booked in several branches or under both types.
    """
    return credit_groups.select(
        F.col("documentobaixa").alias("codpedido"),
        F.col("datamovimento").alias("dt_movimento"),
        "codcliente",
        credit_document_type().alias("tipopedido"),
        "vcred",
    )


def sale_operations(cdoperc: DataFrame) -> DataFrame:
    """Operation types flagged sale or return, with the return sign and the transfer flag."""
    return cdoperc.where(sale_or_return()).select(
        "codoper", return_sign().alias("sinal"), is_transfer().alias("transferencia")
    )


def invoiced_orders(t: Tables, start: DateLike, end: DateLike, branch_rows: DataFrame) -> DataFrame:
    """Invoiced sale and return headers with invoice date in the period, for the given branches."""
    headers = t.pedidoc.where(invoiced() & in_period("datafatura", start, end)).select(
        "codempresa",
        code("tipopedido").alias("tipopedido"),
        "codpedido",
        "codcliente",
        "codoper",
        "datafatura",
        "totalpedido",
    )
    return headers.join(branch_rows, "codempresa").join(sale_operations(t.cdoperc), "codoper")


def credits_of(orders: DataFrame, creditos: DataFrame) -> DataFrame:
    """Credit movements of the documents and customers of some orders, whatever their branch."""
    documents = orders.select(F.col("codpedido").alias("documentobaixa"), "codcliente").distinct()
    return creditos.join(documents, ["documentobaixa", "codcliente"], "left_semi")


def settled_sales(
    t: Tables, start: DateLike, end: DateLike, branch_rows: DataFrame, few_orders: bool = False
) -> DataFrame:
    """One row per (order, settlement, matching credit group) - the summary's grain.

    With ``few_orders`` only credits of the selected orders are summed: that pays where a
    request selects few of all orders, and would cost a second shuffle of them elsewhere.
    """
    settlements = t.encefat.select(
        "codempresa",
        code("tipopedido").alias("tipopedido"),
        "codpedido",
        "codcliente",
        "dt_movimento",
        "vlrdinheiro",
        "vlrtroco",
        "vlrcheque",
        "vlrchpredatado",
        "vlrreceber",
        "vlrcartao",
        "vlrconvenio",
    )
    orders = invoiced_orders(t, start, end, branch_rows)
    paired = orders.join(settlements, SETTLEMENT_KEY)
    movements = credits_of(orders, t.creditos) if few_orders else t.creditos
    credits = credit_match_keys(credits_by_document(movements))
    return paired.join(credits, ["codpedido", "dt_movimento", "codcliente", "tipopedido"], "left")


def summary_sums(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unrounded sums behind the summary per ``keys`` + branch name, from settled sale rows."""
    rounded = F.round("totalpedido", 2)
    transfer = F.col("transferencia")
    return rows.groupBy(*keys, F.col("nomeempresa").alias("TEXTO_FILIAL")).agg(
        F.min("dt_movimento").alias("DATA_DATAINICIAL"),
        F.max("dt_movimento").alias("DATA_DATAFINAL"),
        F.sum(F.col("sinal") * rounded).alias("total"),
        F.sum(F.when(transfer, rounded).otherwise(F.lit(0))).alias("transf"),
        F.sum(F.when(transfer, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("qtd_transf"),
        F.sum("sinal").cast("bigint").alias("qtd"),
        F.sum(F.col("vlrdinheiro") - F.col("vlrtroco")).alias("dinheiro"),
        F.sum(F.col("vlrcheque") + F.col("vlrchpredatado")).alias("cheque"),
        F.sum("vlrreceber").alias("receber"),
        F.sum("vlrcartao").alias("cartao"),
        F.sum("vlrconvenio").alias("convenio"),
        F.sum(F.coalesce(F.col("vcred"), F.lit(0))).alias("credito"),
    )


SUMS = ("total", "transf", "qtd_transf", "qtd", "dinheiro", "cheque", "receber", "cartao", "convenio", "credito")


def merged_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sums of several days or months added up per ``keys`` + branch name."""
    return sums.groupBy(*keys, "TEXTO_FILIAL").agg(
        F.min("DATA_DATAINICIAL").alias("DATA_DATAINICIAL"),
        F.max("DATA_DATAFINAL").alias("DATA_DATAFINAL"),
        *(F.sum(name).alias(name) for name in SUMS),
    )


def summary_of(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The fifteen summary columns, rounded, from their sums."""
    net_value = round2(F.col("total") - F.col("transf"))
    net_count = F.col("qtd") - F.col("qtd_transf")
    return sums.select(
        *keys,
        "TEXTO_FILIAL",
        round2("total").alias("VALOR_TOTALVENDAS"),
        "DATA_DATAINICIAL",
        "DATA_DATAFINAL",
        net_count.alias("TEXTO_QUANTIDADEVENDAS"),
        round2("transf").alias("VALOR_TRANSFERENCIA"),
        F.col("qtd_transf").alias("TEXTO_QUANTTRANSFERENCIA"),
        net_value.alias("VALOR_VENDASFILIAL"),
        exact_ratio2(net_value, net_count).alias("VALOR_TICKETMEDIO"),
        round2("dinheiro").alias("VALOR_VENDADINHEIRO"),
        round2("cheque").alias("VALOR_VENDACHEQUE"),
        round2("receber").alias("VALOR_VENDARECEBER"),
        round2("cartao").alias("VALOR_VENDATEF"),
        round2("convenio").alias("VALOR_VENDAPOS"),
        round2("credito").alias("VALOR_CREDITOAPROVEITADO"),
    )


def summarize(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The fifteen summary columns per ``keys`` + branch name, from settled sale rows."""
    return summary_of(summary_sums(rows, keys), keys)


def sales_summary_all_branches(t: Tables, start: DateLike, end: DateLike) -> DataFrame:
    """The sales summary for every tax ID in one job: one row per (cgc, branch name)."""
    rows = settled_sales(t, start, end, branches(t.filiais))
    return summarize(rows, ["cgc"])


def sales_summary(t: Tables, tax_id: str, start: DateLike, end: DateLike) -> DataFrame:
    """The sales summary of one tax ID and invoice period: one row per branch name."""
    t = for_tax_id(t, tax_id)
    rows = settled_sales(t, start, end, branches(t.filiais, tax_id), few_orders=True)
    return summarize(rows, ["cgc"]).drop("cgc")


def daily_sales_summary(t: Tables, start: DateLike, end: DateLike) -> DataFrame:
    """The summary per tax ID and invoice day: each day equals the one-day summary."""
    rows = settled_sales(t, start, end, branches(t.filiais)).withColumn("dia", F.col("datafatura"))
    return summarize(rows, ["cgc", "dia"])


def monthly_sales_summary(t: Tables, start: DateLike, end: DateLike) -> DataFrame:
    """The summary per tax ID and calendar month of invoice (month days inside the period)."""
    rows = settled_sales(t, start, end, branches(t.filiais)).withColumn("mes", month_start("datafatura"))
    return summarize(rows, ["cgc", "mes"])


def payment_mix(summary: DataFrame, ids: Sequence[str] = ("TEXTO_FILIAL",), with_text: bool = True) -> DataFrame:
    """Six payment-method rows per summary row, in display order, amounts unchanged."""
    mix = ordered_unpivot(summary, list(ids), TENDERS, "metodo", "valor", "decimal(38,2)")
    if with_text:
        mix = mix.withColumn("texto", tender_text("valor"))
    return mix


def kpi_table(summary: DataFrame, ids: Sequence[str] = ("TEXTO_FILIAL",)) -> DataFrame:
    """Nine headline metric rows per summary row: (ordem, metrica, valor, texto)."""
    cards = ordered_unpivot(summary, list(ids), KPIS, "metrica", "valor", "decimal(38,2)")
    text = F.when(F.col("metrica") == KPI_COUNT_METRIC, count_text("valor")).otherwise(brl("valor"))
    return cards.withColumn("texto", text)


def one_year_earlier(day: DateLike) -> dt.date:
    """The same calendar day a year before; 29 February maps to 28 February."""
    d = as_date(day)
    try:
        return d.replace(year=d.year - 1)
    except ValueError:
        return d.replace(year=d.year - 1, day=28)


def period_over_period_sales(t: Tables, start: DateLike, end: DateLike) -> DataFrame:
    """Branch net sales and count beside the same period one year earlier."""
    current = sales_summary_all_branches(t, start, end).select(
        "cgc", "TEXTO_FILIAL", F.col("VALOR_VENDASFILIAL").alias("vendas"), F.col("TEXTO_QUANTIDADEVENDAS").alias("qtd")
    )
    earlier = sales_summary_all_branches(t, one_year_earlier(start), one_year_earlier(end)).select(
        F.col("cgc").alias("cgc_ant"),
        F.col("TEXTO_FILIAL").alias("filial_ant"),
        F.col("VALOR_VENDASFILIAL").alias("vendas_ant"),
        F.col("TEXTO_QUANTIDADEVENDAS").alias("qtd_ant"),
    )
    matched = current.join(
        earlier,
        (current["cgc"] == earlier["cgc_ant"]) & current["TEXTO_FILIAL"].eqNullSafe(earlier["filial_ant"]),
        "full_outer",
    )
    return matched.select(
        F.coalesce("cgc", "cgc_ant").alias("cgc"),
        F.when(F.col("cgc").isNotNull(), F.col("TEXTO_FILIAL")).otherwise(F.col("filial_ant")).alias("TEXTO_FILIAL"),
        "vendas",
        "qtd",
        "vendas_ant",
        "qtd_ant",
        (F.col("vendas") - F.col("vendas_ant")).cast("decimal(38,2)").alias("variacao"),
    )


def sales_by_operation(t: Tables, start: DateLike, end: DateLike) -> DataFrame:
    """The summary's net total split by operation type, per tax ID and branch name.

    Same grain as the summary (settlement rows, credit fan-out included), so the values of
    one branch add up to its ``VALOR_TOTALVENDAS`` before rounding: a reconciliation of
    how sales, returns and transfers make up the total.
    """
    rows = settled_sales(t, start, end, branches(t.filiais))
    names = t.cdoperc.select("codoper", F.col("descricao").alias("operacao"))
    return (
        rows.groupBy("cgc", F.col("nomeempresa").alias("TEXTO_FILIAL"), "codoper")
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.sum(F.col("sinal") * F.round("totalpedido", 2)).alias("valor"),
        )
        .join(names, "codoper", "left")
        .select("cgc", "TEXTO_FILIAL", "codoper", "operacao", "linhas", round2("valor").alias("valor"))
    )


def customer_credit_balance(t: Tables) -> DataFrame:
    """Store credit issued (``'C'``) and applied (``'M'``) per tax ID, branch and customer.

    ``saldo`` = issued - applied, the credit the branch still owes the customer.  Types
    compare without trailing spaces and with case (``'m'`` is neither).  Credits of
    branches without a tax ID are left out, as in every per-tax-ID report.
    """
    kind = code("tiporegistro")
    return (
        t.creditos.where(kind.isin("C", "M"))
        .join(branches(t.filiais), "codempresa")
        .groupBy("cgc", F.col("nomeempresa").alias("TEXTO_FILIAL"), "codcliente")
        .agg(
            money4(F.sum(F.when(kind == "C", F.col("valormovimento")))).alias("emitido"),
            money4(F.sum(F.when(kind == "M", F.col("valormovimento")))).alias("aproveitado"),
        )
        .withColumn(
            "saldo", money4(F.coalesce(F.col("emitido"), F.lit(0)) - F.coalesce(F.col("aproveitado"), F.lit(0)))
        )
    )
