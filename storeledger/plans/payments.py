"""What was paid for each invoiced order, over all its settlements and applied credits.

The sales summary pairs settlements with credits and repeats amounts where several match;
here every settlement and every credit movement counts once for its order, so the result
shows orders that were really paid too little or too much.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.codes import code, round2
from storeledger.functions.predicates import applied_credit, credit_document_type, invoiced, sale_or_return
from storeledger.sources.schemas import ORDER_KEY
from storeledger.sources.tables import Tables

#: Tenders of a settlement; the change given back is taken off.
TENDERS = ("vlrdinheiro", "vlrcheque", "vlrchpredatado", "vlrreceber", "vlrcartao", "vlrconvenio")


def order_payments(t: Tables) -> DataFrame:
    """``pago`` and ``credito`` per order key that has settlements.

    Settlements are summed by order and date first: a credit belongs to an order settled on
    its date, and so meets that date once, however many settlements it has.
    """
    given = reduce(add, [F.coalesce(tender, F.lit(0)) for tender in TENDERS])
    settled = (
        t.encefat.withColumn("tipopedido", code("tipopedido"))
        .groupBy(*ORDER_KEY, "dt_movimento")
        .agg(F.sum(given - F.coalesce("vlrtroco", F.lit(0))).alias("pago"))
    )
    documents = {"codpedido": F.col("documentobaixa"), "tipopedido": credit_document_type(), "dt_movimento": F.col("datamovimento")}
    match = ["codcliente", *documents]
    credits = t.creditos.where(applied_credit()).withColumns(documents).groupBy(*match).agg(F.sum("valormovimento").alias("credito"))
    return settled.join(credits, match, "left").groupBy(*ORDER_KEY).agg(F.sum("pago").alias("pago"), F.sum("credito").alias("credito"))


def reconcile_order_payments(t: Tables) -> DataFrame:
    """Invoiced sales and returns whose payments and credits do not add up to their total.

    An order stored several times counts once, with its highest total.  Missing amounts are 0.
    """
    orders = (
        t.pedidoc.where(invoiced())
        .join(t.cdoperc.where(sale_or_return()).select("codoper"), "codoper", "left_semi")
        .withColumn("tipopedido", code("tipopedido"))
        .groupBy(*ORDER_KEY)
        .agg(F.max(F.coalesce("totalpedido", F.lit(0))).alias("total"))
    )
    amounts = [round2(F.coalesce(name, F.lit(0))).alias(name) for name in ("total", "pago", "credito")]
    compared = orders.join(order_payments(t), list(ORDER_KEY), "left").select(*ORDER_KEY, *amounts)
    difference = (F.col("pago") + F.col("credito") - F.col("total")).cast("decimal(38,2)")
    return compared.withColumn("diferenca", difference).where("diferenca <> 0")
