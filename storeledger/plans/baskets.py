"""Products bought together: pairs of products that share orders more often than once.

Orders are read as sets of products.  Products in fewer orders than the least count of a pair
cannot be part of one, so they go before any pair is formed.  An order of very many products
is cut into blocks, and each pair of blocks is a row of its own that any task can take; what
the tasks find is added up before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.codes import code
from storeledger.functions.predicates import active_product
from storeledger.operators.scope import DateLike, branches
from storeledger.plans.products import sale_operations, sold_orders
from storeledger.session import shared_dir
from storeledger.sources.schemas import ORDER_KEY
from storeledger.sources.tables import Tables

#: Products of one order whose pairs are formed in one row.
BLOCK = 256


def order_products(t: Tables, start: DateLike, end: DateLike) -> DataFrame:
    """Each active product of each sale, once: order key, ``cgc`` and ``codprod``."""
    orders = sold_orders(t, start, end, branches(t.filiais), sale_operations(t.cdoperc)).select("cgc", *ORDER_KEY).distinct()
    lines = t.pedidoi.select(
        "codempresa", code("tipopedido").alias("tipopedido"), "codpedido", "codcliente", "codprod"
    ).distinct()
    known = t.produto.where(active_product()).select("codprod")
    return orders.join(lines, list(ORDER_KEY)).join(known, "codprod", "left_semi")


def product_pairs(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """``cgc, codprod_a, codprod_b`` for every two products of each basket (``cgc``, sorted ``products``)."""
    size = F.size("products")
    # A fixed number of tasks: the rows are few and small, but each makes very many pairs.
    tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = F.transform(F.sequence(F.lit(0), F.floor((size - 1) / block).cast("int")), lambda i: F.slice("products", i * block + 1, block))
    long = (
        baskets.where(size > block)
        .select("cgc", F.posexplode(parts).alias("place", "first"), parts.alias("parts"))
        .select("cgc", "first", F.explode(F.slice("parts", F.col("place") + 1, F.size("parts"))).alias("second"))
        .repartition(tasks, "first", "second")
    )
    rows = baskets.where(size <= block).select("cgc", F.col("products").alias("first"), F.col("products").alias("second"))
    one = rows.unionByName(long).select("cgc", F.explode("first").alias("codprod_a"), "second")
    return one.select("cgc", "codprod_a", F.explode("second").alias("codprod_b")).where("codprod_a < codprod_b")


def products_bought_together(t: Tables, start: DateLike, end: DateLike, least_orders: int = 2) -> DataFrame:
    """Per tax ID, the pairs of products found together in ``least_orders`` orders or more.

    ``juntos`` counts those orders, ``pedidos_a`` and ``pedidos_b`` the orders with each product
    and ``pedidos`` all orders of the tax ID; ``lift`` is how many times more often than by
    chance the two meet.
    """
    shared_dir(t.spark)
    items = order_products(t, start, end).checkpoint()  # used four times below
    orders = items.select("cgc", *ORDER_KEY).distinct().groupBy("cgc").agg(F.count("*").alias("pedidos"))
    sold = items.groupBy("cgc", "codprod").agg(F.count("*").alias("vezes")).where(F.col("vezes") >= least_orders)
    baskets = (
        items.join(sold, ["cgc", "codprod"], "left_semi")
        .groupBy("cgc", *ORDER_KEY)
        .agg(F.sort_array(F.collect_list("codprod")).alias("products"))
        .where(F.size("products") > 1)
    )
    pairs = (
        product_pairs(baskets)
        .groupBy("cgc", "codprod_a", "codprod_b")
        .agg(F.count("*").alias("juntos"))
        .where(F.col("juntos") >= least_orders)
    )
    for side in ("a", "b"):
        pairs = pairs.join(sold.toDF("cgc", f"codprod_{side}", f"pedidos_{side}"), ["cgc", f"codprod_{side}"])
    lift = F.col("juntos").cast("double") * F.col("pedidos") / (F.col("pedidos_a") * F.col("pedidos_b"))
    return pairs.join(orders, "cgc").select(
        "cgc", "codprod_a", "codprod_b", "juntos", "pedidos_a", "pedidos_b", "pedidos", lift.alias("lift")
    )
