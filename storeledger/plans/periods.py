"""The four reports for many requests at once, each with a tax ID and a period of its own.

The facts are read once and summed by day, and the days by month.  Such sums add up to any
period, so a request is cut into the whole months it covers and the single days at its ends,
and meets the sums by equal tax ID and date: a long period costs a few dozen rows more than a
short one, and no request is compared with dates it does not cover.

Products are too many for that: each day sells others, so a request's sums are as many as the lines
it covers.  Therefore the products of a tax ID are dealt into lots.  A lot's sums stay in one task,
which adds them up for every request and passes on the best sellers only.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.codes import month_start
from storeledger.functions.predicates import active_product, sale_only, sale_or_return
from storeledger.operators.ranking import rank_rows
from storeledger.operators.scope import DateLike, branches
from storeledger.plans import expenses, products, sales
from storeledger.session import shared_dir, store_path
from storeledger.sources.tables import Tables

REQUEST_KEYS = ["cgc", "inicio", "fim"]
_PIECE = ["cgc", "grao", "data"]
#: Lots that the products of one branch are dealt into.
LOTS = 32
#: Sums that one task holds of a branch of average size.
TASK_SUMS = 500_000
#: Days and months of requests that are sent to every task at once.
SENT_PIECES = 1_000_000


def calendar_pieces(requests: DataFrame) -> DataFrame:
    """Each request with its whole months (``grao`` 'mes', first day as ``data``) and other days ('dia').

    A period that ends before it starts has no pieces.
    """
    months = "IF(primeiro < proximo, sequence(primeiro, add_months(proximo, -1), INTERVAL 1 MONTH), array())"
    before = "IF(inicio < primeiro, sequence(inicio, date_sub(primeiro, 1)), array())"
    after = "IF(proximo <= fim, sequence(proximo, fim), array())"
    days = f"IF(primeiro < proximo, concat({before}, {after}), sequence(inicio, fim))"
    bounded = (
        requests.where("inicio <= fim")
        .withColumn("primeiro", F.expr("IF(day(inicio) = 1, inicio, add_months(trunc(inicio, 'MM'), 1))"))
        .withColumn("proximo", F.expr("trunc(date_add(fim, 1), 'MM')"))
    )
    parts = [
        bounded.select(*requests.columns, F.lit(grain).alias("grao"), F.explode(F.expr(dates)).alias("data"))
        for grain, dates in (("mes", months), ("dia", days))
    ]
    return parts[0].unionByName(parts[1])


def _sum_of(*columns: str) -> Callable[[DataFrame, Sequence[str]], DataFrame]:
    """Adds up some columns of rows with equal other columns."""

    def merge(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return rows.groupBy(*keys).agg(*(F.sum(c).cast("decimal(38,4)").alias(c) for c in columns))

    return merge


def _for_requests(
    pieces: DataFrame, by_day: DataFrame, keys: Sequence[str], merge: Callable[[DataFrame, Sequence[str]], DataFrame]
) -> DataFrame:
    """The sums of each request's days and months, one row for each."""
    days = by_day.withColumnRenamed("dia", "data").checkpoint()
    months = merge(days.withColumn("data", month_start("data")), [*keys, "data"])
    both = days.withColumn("grao", F.lit("dia")).unionByName(months.withColumn("grao", F.lit("mes")))
    return pieces.join(both, _PIECE)


def daily_lines(t: Tables, start: DateLike, end: DateLike, branch_rows: DataFrame) -> DataFrame:
    """Lines of sales and returns, summed by day and written to a new shared folder.

    ``venda`` tells the lines that product reports count.  Two reports start from these sums.
    """
    operations = t.cdoperc.where(sale_or_return()).select("codoper", F.coalesce(sale_only(), F.lit(False)).alias("venda"))
    folder = store_path(t.spark, f"daily-lines-{uuid.uuid4().hex}")
    lines = products.order_lines(t, start, end, branch_rows, operations, by="dia")
    lines.write.parquet(folder)
    return t.spark.read.schema(lines.schema).parquet(folder)


def best_seller_sums(lines: DataFrame, pieces: DataFrame, shops: DataFrame) -> DataFrame:
    """Sums of active products per request, branch and product, from :func:`daily_lines`.

    All sums of a lot are in one task.  Requests come to them in turns, so that neither the
    requests of a turn nor their sums outgrow a task, however many there are.
    """
    merge, product = _sum_of("quantidade", "totalrateado"), ["loja", "lote", "codprod", "descricao"]
    dates = F.array(
        F.struct(F.lit("dia").alias("grao"), F.col("dia").alias("data")),
        F.struct(F.lit("mes").alias("grao"), month_start("dia").alias("data")),
    )
    sold = lines.where(F.col("venda") & active_product())
    numbers = products.numbered_branches(shops).select("loja", "cgc").distinct()
    asked = pieces.join(numbers, "cgc").select("loja", "grao", "data", "inicio", "fim")

    by_day = sold.groupBy("loja", "dia").agg(F.count(F.lit(1)).alias("somas"))
    by_date = by_day.select("loja", "somas", F.inline(dates)).groupBy("loja", "grao", "data").agg(F.sum("somas").alias("somas"))
    sizes = asked.join(by_date, ["loja", "grao", "data"], "left")
    sent, sums = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("somas"), F.lit(0))).first()
    tasks = 1 + min(max(sold.count(), sums) // TASK_SUMS, LOTS * numbers.count())
    turns = 1 + max(sent // SENT_PIECES, sums // (tasks * TASK_SUMS))

    lots = sold.withColumn("lote", F.pmod(F.xxhash64("codprod"), F.lit(LOTS))).select(*product, "dia", "quantidade", "totalrateado")
    dated = lots.repartition(tasks, "loja", "lote").select("*", F.inline(dates)).drop("dia")
    dated = merge(dated, [*product, "grao", "data"])
    turn = F.pmod(F.xxhash64("loja", "inicio", "fim"), F.lit(turns))
    found = [
        merge(dated.join(F.broadcast(asked.where(turn == i)), ["loja", "grao", "data"]), [*product, "inicio", "fim"])
        for i in range(turns)
    ]
    named = products.with_branch_names(reduce(DataFrame.unionByName, found), shops)
    return named.withColumnRenamed("nomeempresa", "TEXTO_NOMEEMPRESA")


def reports_for_requests(t: Tables, requests: DataFrame, top: int = 15) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the four reports with ``cgc``, ``inicio`` and ``fim`` for distinct requests.

    ``t`` holds the branches of the requested tax IDs.  Each report equals the one that the
    single request gives.
    """
    shared_dir(t.spark)
    pieces = calendar_pieces(requests.select(*REQUEST_KEYS))
    start, end = requests.agg(F.min("inicio"), F.max("fim")).first()
    shops = branches(t.filiais)
    daily = daily_lines(t, start, end, shops)

    def summary() -> DataFrame:
        rows = sales.settled_sales(t, start, end, shops).withColumn("dia", F.col("datafatura"))
        found = _for_requests(
            pieces,
            sales.summary_sums(rows, ["cgc", "dia"]),
            ["cgc"],
            lambda sums, keys: sales.merged_sums(sums, keys),
        )
        return sales.summary_of(sales.merged_sums(found, REQUEST_KEYS), REQUEST_KEYS)

    def groups() -> DataFrame:
        keys, merge = ["cgc", "TEXTO_FILIAL", "TEXTO_GRUPO"], _sum_of("quantidade", "totalrateado")
        numbered = merge(daily, ["loja", "codgrupo", "dia"])
        lines = merge(products.labelled_lines(numbered, t.gruprod, shops), [*keys, "dia"])
        report = products.group_report(_for_requests(pieces, lines, keys, merge), REQUEST_KEYS)
        dates = {"DATA_DATAINICIAL": "inicio", "DATA_DATAFINAL": "fim"}
        named = report.withColumns({name: F.col(day).cast("string") for name, day in dates.items()})
        return named.select(*REQUEST_KEYS, *products.GROUP_COLUMNS)

    def best_sellers() -> DataFrame:
        report = products.product_report(best_seller_sums(daily, pieces, shops), REQUEST_KEYS)
        ranked = rank_rows(report, products.quantity_order(), partition_by=REQUEST_KEYS, k=top)
        return ranked.select(*REQUEST_KEYS, *products.PRODUCT_COLUMNS)

    def costs() -> DataFrame:
        keys, merge = ["cgc", "FILIAL", "CONTACX", "DESCRICAO", "arm"], _sum_of("TOTAL")
        rows = expenses.expense_arm_rows(t, start, end).withColumn("dia", F.col("data"))
        found = _for_requests(pieces, expenses.arm_totals(rows, extra=("dia",)), keys, merge)
        # A period's card fees count if they are positive as a whole, whatever single days were.
        return expenses.consolidate_arm_totals(merge(found, [*REQUEST_KEYS, *keys[1:]]), extra=("inicio", "fim"))

    return {"vendas": summary, "grupos": groups, "produtos": best_sellers, "despesas": costs}
