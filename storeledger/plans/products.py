"""Sales by product group and best-selling products.

Both start from invoiced order headers in an **order-date** period, joined to their lines
on the full order key and to the product table; lines with an unknown product drop out.
The group report takes operations flagged sale or return and adds lines as stored; the
product reports take operations flagged sale (a return also flagged sale stays) and
active products only.  Quantities and values are summed, then rounded once.

Lines are summed per branch name and product code before they meet the product table: a
best seller is then a few rows for each branch, not a large share of all lines in one task.
Until then a number stands for tax ID and branch name, and equal rows of the product table are
counted instead of summed again, so that a task holds one small entry per sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.codes import code, month_start, round2
from storeledger.functions.predicates import (
    SUBTOTAL_LABEL,
    active_product,
    group_label,
    invoiced,
    not_subtotal,
    sale_only,
    sale_or_return,
)
from storeledger.functions.formats import kg_text, product_label
from storeledger.operators.ranking import rank_rows, top_k
from storeledger.operators.scope import DateLike, as_date, branches, for_tax_id, in_period
from storeledger.sources.schemas import ORDER_KEY
from storeledger.sources.tables import Tables


def sold_orders(
    t: Tables, start: DateLike | None, end: DateLike | None, branch_rows: DataFrame, operations: DataFrame
) -> DataFrame:
    """Invoiced order headers with order date in the period, of the given branches and operations."""
    headers = t.pedidoc.where(invoiced())
    if start is not None and end is not None:
        headers = headers.where(in_period("datapedido", start, end))
    return (
        headers.select("codempresa", code("tipopedido").alias("tipopedido"), "codpedido", "codcliente", "codoper", "datapedido")
        .join(branch_rows, "codempresa")
        .join(operations, "codoper")
    )


def numbered_branches(branch_rows: DataFrame) -> DataFrame:
    """Branches with one number (``loja``) for all of a tax ID that share a name."""
    return branch_rows.withColumn("loja", F.dense_rank().over(Window.orderBy("cgc", "nomeempresa")))


def with_branch_names(rows: DataFrame, branch_rows: DataFrame) -> DataFrame:
    """Replaces the number ``loja`` by the tax ID and branch name it stands for."""
    names = numbered_branches(branch_rows).select("loja", "cgc", "nomeempresa").distinct()
    return rows.join(names, "loja").drop("loja")


def summed_lines(
    t: Tables,
    start: DateLike | None,
    end: DateLike | None,
    branch_rows: DataFrame,
    operations: DataFrame,
    by: str | None = None,
) -> DataFrame:
    """Summed lines of invoiced orders with order date in the period.

    One row per branch number ``loja``, product code, further column of ``operations`` and, if
    asked, month or day of order (``mes`` or ``dia``).

    Headers are filtered before they meet the lines, so the line table is joined only to the
    headers that can contribute.
    """
    shops = numbered_branches(branch_rows).select("codempresa", "loja")
    headers = sold_orders(t, start, end, shops, operations)
    lines = t.pedidoi.select(
        "codempresa",
        code("tipopedido").alias("tipopedido"),
        "codpedido",
        "codcliente",
        "codprod",
        "quantidade",
        "totalrateado",
    )
    keys = ["loja", "codprod", *(c for c in operations.columns if c != "codoper")]
    sold = headers.join(lines, list(ORDER_KEY)).where(F.col("codprod").isNotNull())
    if by:
        date = month_start("datapedido") if by == "mes" else F.col("datapedido")
        sold, keys = sold.withColumn(by, date), [*keys, by]
    if sold.isStreaming:  # a stream keeps its sums once, by product, in its state
        return sold.select(*keys, "quantidade", "totalrateado")
    return sold.groupBy(*keys).agg(*(F.sum(c).cast("decimal(28,4)").alias(c) for c in ("quantidade", "totalrateado")))


def order_lines(
    t: Tables, start: DateLike, end: DateLike, branch_rows: DataFrame, operations: DataFrame, by: str | None = None
) -> DataFrame:
    """:func:`summed_lines` with every row of their product in the product table."""
    products = t.produto.select("codprod", "descricao", "codgrupo", "ativo")
    return summed_lines(t, start, end, branch_rows, operations, by).join(products, "codprod")


def group_operations(cdoperc: DataFrame) -> DataFrame:
    return cdoperc.where(sale_or_return()).select("codoper")


def sale_operations(cdoperc: DataFrame) -> DataFrame:
    return cdoperc.where(sale_only()).select("codoper")


def with_group_label(lines: DataFrame, gruprod: DataFrame) -> DataFrame:
    """Adds the product group's label; a missing group or label reads ``SEM GRUPO``."""
    groups = gruprod.select("codgrupo", F.col("descricao").alias("grupo"))
    return lines.join(groups, "codgrupo", "left").withColumn("TEXTO_GRUPO", group_label("grupo"))


def labelled_lines(lines: DataFrame, gruprod: DataFrame, branch_rows: DataFrame) -> DataFrame:
    """:func:`order_lines` with their group's label, and the branch name as ``TEXTO_FILIAL``."""
    return with_group_label(with_branch_names(lines, branch_rows), gruprod).withColumnRenamed("nomeempresa", "TEXTO_FILIAL")


def group_lines(t: Tables, start: DateLike, end: DateLike, branch_rows: DataFrame, by: str | None = None) -> DataFrame:
    """Summed lines of sales and returns with their group's label, and the branch name as ``TEXTO_FILIAL``."""
    return labelled_lines(order_lines(t, start, end, branch_rows, group_operations(t.cdoperc), by), t.gruprod, branch_rows)


def group_report(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rounded sums per ``keys``, branch name and group, plus a ``Total`` row per branch name.

    Detail and subtotal come from one pass over the lines (grouping sets), so the subtotal
    is the rounded sum of raw lines, not the sum of rounded group rows, and there is no
    grand total.  A real group labelled ``Total`` gives a second such row.
    """
    branch = [*keys, "TEXTO_FILIAL"]
    grouped = lines.groupingSets([[*branch, "TEXTO_GRUPO"], branch], *branch, "TEXTO_GRUPO").agg(
        F.sum("quantidade").alias("quantidade"),
        F.sum("totalrateado").alias("valor"),
        F.grouping("TEXTO_GRUPO").alias("subtotal"),
    )
    return grouped.select(
        *branch,
        F.when(F.col("subtotal") == 1, F.lit(SUBTOTAL_LABEL)).otherwise(F.col("TEXTO_GRUPO")).alias("TEXTO_GRUPO"),
        round2("quantidade").alias("QUANTIDADE_GRUPO"),
        round2("valor").alias("VALOR_GRUPO"),
    )


GROUP_COLUMNS = ["TEXTO_FILIAL", "DATA_DATAINICIAL", "DATA_DATAFINAL", "TEXTO_GRUPO", "QUANTIDADE_GRUPO", "VALOR_GRUPO"]


def sales_by_group_all_branches(t: Tables, start: DateLike, end: DateLike, tax_id: str | None = None) -> DataFrame:
    """Quantity and value per (tax ID, branch name, group label) plus a ``Total`` row per branch."""
    report = group_report(group_lines(t, start, end, branches(t.filiais, tax_id)), ["cgc"])
    dates = {"DATA_DATAINICIAL": start, "DATA_DATAFINAL": end}
    return report.withColumns({name: F.lit(as_date(day).isoformat()) for name, day in dates.items()}).select(
        "cgc", *GROUP_COLUMNS
    )


def sales_by_group(t: Tables, tax_id: str, start: DateLike, end: DateLike) -> DataFrame:
    """The group report of one tax ID and order period."""
    return sales_by_group_all_branches(for_tax_id(t, tax_id), start, end, tax_id).drop("cgc")


def group_ranking(by_group: DataFrame, partition: Sequence[str] = ("TEXTO_FILIAL",)) -> DataFrame:
    """Groups without ``Total`` rows, ranked per branch by value (NULL last), then label."""
    ranked = rank_rows(
        by_group.where(not_subtotal()),
        [F.desc_nulls_last("VALOR_GRUPO"), F.asc("TEXTO_GRUPO")],
        partition_by=list(partition),
    )
    return ranked.select(
        *partition, "RANK", "TEXTO_GRUPO", "QUANTIDADE_GRUPO", "VALOR_GRUPO", kg_text("QUANTIDADE_GRUPO").alias("kg_text")
    )


def group_sales_by_month(t: Tables, start: DateLike, end: DateLike) -> DataFrame:
    """Group quantity and value per tax ID, calendar month of order and branch, no subtotals."""
    lines = group_lines(t, start, end, branches(t.filiais), by="mes")
    return (
        lines.groupBy("cgc", "mes", "TEXTO_FILIAL", "TEXTO_GRUPO")
        .agg(F.sum("quantidade").alias("q"), F.sum("totalrateado").alias("v"))
        .select("cgc", "mes", "TEXTO_FILIAL", "TEXTO_GRUPO", round2("q").alias("QUANTIDADE_GRUPO"), round2("v").alias("VALOR_GRUPO"))
    )


def product_sums(t: Tables, start: DateLike, end: DateLike, branch_rows: DataFrame, by: str | None = None) -> DataFrame:
    """Unrounded sums of active products, one row per tax ID, branch name, product and ``by``."""
    active = t.produto.where(active_product() & F.col("codprod").isNotNull())
    products = active.groupBy("codprod", "descricao").agg(F.count(F.lit(1)).cast("int").alias("vezes"))
    lines = summed_lines(t, start, end, branch_rows, sale_operations(t.cdoperc), by).join(products, "codprod")
    sums = {c: (F.col(c) * F.col("vezes")).cast("decimal(38,4)") for c in ("quantidade", "totalrateado")}
    named = with_branch_names(lines.withColumns(sums).drop("vezes"), branch_rows)
    named = named.withColumnRenamed("nomeempresa", "TEXTO_NOMEEMPRESA")
    if named.isStreaming:
        keys = [c for c in named.columns if c not in sums]
        return named.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums))
    return named


def product_report(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The product report's columns from its sums per ``keys``, branch name and product."""
    return sums.select(
        *keys,
        "TEXTO_NOMEEMPRESA",
        "codprod",
        "descricao",
        product_label("codprod", "descricao").alias("TEXTO_PRODUTO"),
        round2("quantidade").alias("QUANTIDADE_VENDIDA"),
        round2("totalrateado").alias("VALOR_VENDA"),
    )


def _product_candidates(t: Tables, start: DateLike, end: DateLike, branch_rows: DataFrame) -> DataFrame:
    return product_report(product_sums(t, start, end, branch_rows), ["cgc"])


def product_sales(t: Tables, start: DateLike, end: DateLike) -> DataFrame:
    """Every active product's quantity and value per tax ID and branch name, no cut."""
    return _product_candidates(t, start, end, branches(t.filiais))


def product_sales_by_month(t: Tables, start: DateLike, end: DateLike) -> DataFrame:
    """Product quantity and value per tax ID, calendar month of order and branch name."""
    sums = product_sums(t, start, end, branches(t.filiais), by="mes")
    return product_report(sums, ["cgc", "mes"]).drop("TEXTO_PRODUTO")


def quantity_order() -> list:
    """Quantity descending (NULL last), then smaller product code, then branch name."""
    return [F.desc_nulls_last("QUANTIDADE_VENDIDA"), F.asc("codprod"), F.asc("TEXTO_NOMEEMPRESA")]


def value_order() -> list:
    """Value descending (NULL last), then quantity descending, product code, branch name."""
    return [
        F.desc_nulls_last("VALOR_VENDA"),
        F.desc_nulls_last("QUANTIDADE_VENDIDA"),
        F.asc("codprod"),
        F.asc("TEXTO_NOMEEMPRESA"),
    ]


PRODUCT_COLUMNS = ["RANK", "TEXTO_NOMEEMPRESA", "codprod", "TEXTO_PRODUTO", "QUANTIDADE_VENDIDA", "VALOR_VENDA"]


def top_products(t: Tables, tax_id: str, start: DateLike, end: DateLike, k: int = 15) -> DataFrame:
    """The ``k`` active products of one tax ID with the highest quantity sold."""
    t = for_tax_id(t, tax_id)
    candidates = _product_candidates(t, start, end, branches(t.filiais, tax_id))
    return top_k(candidates, quantity_order(), k).select(*PRODUCT_COLUMNS)


def top_products_per_branch(t: Tables, start: DateLike, end: DateLike, k: int = 15) -> DataFrame:
    """The top ``k`` products by quantity for every tax ID, ranks restarting per tax ID."""
    candidates = _product_candidates(t, start, end, branches(t.filiais))
    return rank_rows(candidates, quantity_order(), partition_by=["cgc"], k=k).select("cgc", *PRODUCT_COLUMNS)


def top_products_by_value(
    t: Tables, tax_id: str, start: DateLike, end: DateLike, pool: int = 15, k: int = 10
) -> DataFrame:
    """Among the top ``pool`` by quantity, the ``k`` with the highest value.

    A two-stage cut: the best earner overall is absent if it misses the quantity pool.
    """
    pooled = top_products(t, tax_id, start, end, pool).drop("RANK")
    return top_k(pooled, value_order(), k).select(*PRODUCT_COLUMNS, kg_text("QUANTIDADE_VENDIDA").alias("kg_text"))


def line_counts_by_product(t: Tables) -> DataFrame:
    """Number of order lines per (tax ID, product) over all history, repeated rows counting.

    Lines need a known product and an existing header; no date or operation filter.
    """
    headers = t.pedidoc.select("codempresa", code("tipopedido").alias("tipopedido"), "codpedido", "codcliente").join(
        branches(t.filiais).select("codempresa", "cgc"), "codempresa"
    )
    lines = t.pedidoi.where(F.col("codprod").isNotNull()).select(
        "codempresa", code("tipopedido").alias("tipopedido"), "codpedido", "codcliente", "codprod"
    )
    known = lines.join(t.produto.select("codprod"), "codprod", "left_semi")
    return known.join(headers, list(ORDER_KEY)).groupBy("cgc", "codprod").agg(F.count(F.lit(1)).alias("linhas"))


def approx_top_products(t: Tables, k: int = 20) -> DataFrame:
    """The heaviest ``k`` products by line count per tax ID.

    Counts come from a partial-then-final aggregation over (tax ID, product) - far fewer
    keys than lines - so the counts are exact (error 0, within any error bound) at the
    cost of one shuffle of pre-aggregated rows; only ``k`` rows per tax ID are kept.
    """
    counts = line_counts_by_product(t)
    ranked = rank_rows(counts, [F.desc("linhas"), F.asc("codprod")], partition_by=["cgc"], k=k, rank_col="posicao")
    return ranked.select("cgc", "codprod", F.col("linhas").alias("linhas_est"))
