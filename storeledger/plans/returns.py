"""Returns and the orders they return.

A return header points at the order it returns through ``codpedidodevolucao`` and
``tipopedidodevolucao``, within the same branch and customer.  Most headers carry no
reference; they are kept out of the joins so that their NULL keys never gather in one
shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.codes import code, money4
from storeledger.session import shared_dir
from storeledger.sources.tables import Tables

ORDER_KEY = ["codempresa", "tipopedido", "codpedido", "codcliente"]


def return_order_match(t: Tables) -> DataFrame:
    """Each header left-matched to every header it returns (same branch and customer)."""
    headers = t.pedidoc.select(
        "codempresa",
        "tipopedido",
        "codpedido",
        "codcliente",
        money4("totalpedido").alias("totalpedido"),
        "codpedidodevolucao",
        code("tipopedidodevolucao").alias("ref_tipo"),
    )
    has_ref = F.col("codpedidodevolucao").isNotNull() & F.col("ref_tipo").isNotNull()
    originals = t.pedidoc.select(
        F.col("codempresa").alias("o_empresa"),
        F.col("codcliente").alias("o_cliente"),
        F.col("codpedido").alias("orig_codpedido"),
        F.col("tipopedido").alias("orig_tipopedido"),
        code("tipopedido").alias("o_tipo"),
        F.col("datapedido").alias("orig_datapedido"),
        money4("totalpedido").alias("orig_totalpedido"),
    )
    referencing = headers.where(has_ref)
    matched = referencing.join(
        originals,
        (referencing["codempresa"] == originals["o_empresa"])
        & (referencing["codcliente"] == originals["o_cliente"])
        & (referencing["codpedidodevolucao"] == originals["orig_codpedido"])
        & (referencing["ref_tipo"] == originals["o_tipo"]),
        "left",
    )
    columns = [*ORDER_KEY, "totalpedido", "orig_codpedido", "orig_tipopedido", "orig_datapedido", "orig_totalpedido"]
    unreferenced = headers.where(~has_ref | has_ref.isNull()).select(
        *ORDER_KEY,
        "totalpedido",
        F.lit(None).cast("bigint").alias("orig_codpedido"),
        F.lit(None).cast("string").alias("orig_tipopedido"),
        F.lit(None).cast("date").alias("orig_datapedido"),
        F.lit(None).cast("decimal(38,4)").alias("orig_totalpedido"),
    )
    return matched.select(*columns).unionByName(unreferenced)


def _order(codpedido: str, tipopedido: str):
    return F.struct(F.col(codpedido).alias("p"), F.col(tipopedido).alias("t"))


def return_chain_root(t: Tables) -> DataFrame:
    """For every distinct order key, the first order of its return chain and the chain depth.

    The walk follows parent references one step per round and stops at an order without a
    reference, at a reference to a missing order (``dangling``) or before revisiting an
    order (a cycle).  Orders without a reference - nearly all - are their own root at
    depth 0 and never enter a join; the rounds carry only walks still going, and run
    until every walk has stopped.  Each round's state is checkpointed to the shared
    folder, so lineage stays short and a lost executor recomputes one round at most.
    """
    shared_dir(t.spark)
    has_ref = F.col("codpedidodevolucao").isNotNull() & F.col("tipopedidodevolucao").isNotNull()
    nodes = (
        t.pedidoc.select(
            "codempresa",
            code("tipopedido").alias("tipopedido"),
            "codpedido",
            "codcliente",
            F.when(has_ref, F.struct(F.col("codpedidodevolucao").alias("p"), code("tipopedidodevolucao").alias("t"))).alias("ref"),
        )
        .groupBy(*ORDER_KEY)
        .agg(F.min("ref").alias("ref"))
    )
    finished: list[DataFrame] = [
        nodes.where(F.col("ref").isNull()).select(
            *ORDER_KEY,
            F.col("codpedido").alias("root_codpedido"),
            F.col("tipopedido").alias("root_tipopedido"),
            F.lit(0).alias("depth"),
            F.lit(False).alias("dangling"),
        )
    ]
    existing = nodes.select("codempresa", "codcliente", _order("codpedido", "tipopedido").alias("ref"), F.lit(True).alias("found"))
    # One edge per order that has a reference: where it points, and whether that order exists.
    edges = (
        nodes.where(F.col("ref").isNotNull())
        .join(existing, ["codempresa", "codcliente", "ref"], "left")
        .select(
            "codempresa",
            "codcliente",
            _order("codpedido", "tipopedido").alias("cur"),
            F.col("ref").alias("parent"),
            F.coalesce("found", F.lit(False)).alias("found"),
        )
        .checkpoint()
    )
    # Every referencing order starts a walk standing on itself.
    state = edges.select(
        "codempresa",
        F.col("cur.t").alias("tipopedido"),
        F.col("cur.p").alias("codpedido"),
        "codcliente",
        "cur",
        F.lit(0).alias("depth"),
        F.array("cur").alias("visited"),
    )
    while True:
        stepped = state.join(edges, ["codempresa", "codcliente", "cur"], "left")
        advancing = F.coalesce(F.col("found") & ~F.array_contains("visited", F.col("parent")), F.lit(False))
        done = stepped.where(~advancing).select(
            *ORDER_KEY,
            F.col("cur.p").alias("root_codpedido"),
            F.col("cur.t").alias("root_tipopedido"),
            F.col("depth").cast("int").alias("depth"),
            (F.col("parent").isNotNull() & ~F.col("found")).alias("dangling"),
        )
        finished.append(done.checkpoint())
        state = (
            stepped.where(advancing)
            .select(
                *ORDER_KEY,
                F.col("parent").alias("cur"),
                (F.col("depth") + 1).alias("depth"),
                F.concat("visited", F.array("parent")).alias("visited"),
            )
            .checkpoint()
        )
        if state.isEmpty():
            break
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result.select(*ORDER_KEY, "root_codpedido", "root_tipopedido", F.col("depth").cast("int"), "dangling")
