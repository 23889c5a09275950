"""Publishing fact tables without the rows that reports would drop silently.

Every row of a fact table is tested against the tables it refers to.  The first reference that
leads nowhere is its reason (``motivo``); rows without one are ``ok``.  A table is written once,
unchanged but for one folder for each reason, so the rows set aside lie beside those published.

Codes compare without trailing spaces and with case; NULL is in no table.  References are tested
against the tables as given: lines of an order whose own header is set aside stay published.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from storeledger.functions.codes import code
from storeledger.functions.predicates import card_receivable
from storeledger.sources.schemas import ORDER_KEY, SCHEMAS
from storeledger.sources.tables import Tables

REASON = "motivo"
PUBLISHED = "ok"
FACTS = ("pedidoc", "pedidoi", "encefat", "docurec", "movimen", "moviban")


def _comparable(table: DataFrame, column: str) -> Column:
    return code(table[column]) if isinstance(table.schema[column].dataType, StringType) else table[column]


def _lacking(rows: DataFrame, columns: Sequence[str], known: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Adds ``name``: true for rows whose columns are not among the keys of ``known``."""
    found = known.select(*(_comparable(known, key).alias(f"_{i}") for i, key in enumerate(keys))).distinct()
    same = [_comparable(rows, column) == found[f"_{i}"] for i, column in enumerate(columns)]
    marked = rows.join(found.withColumn("_there", F.lit(True)), same, "left")
    return marked.withColumn(name, F.col("_there").isNull()).drop("_there", *found.columns)


def with_reason(t: Tables, name: str) -> DataFrame:
    """The rows of a fact table, unchanged, with the first reason to set them aside or ``ok``."""
    accounts = (t.pcontas, ["contacx"])
    agreements = t.cartcon.select("codigo", "contacxaretencao")
    rows = t[name]
    checks = {
        "pedidoc": [("operacao", "codoper", t.cdoperc, ["codoper"])],
        "pedidoi": [("produto", "codprod", t.produto, ["codprod"])],
        "encefat": [],
        "docurec": [("acordo", "codvinculo", t.cartcon, ["codigo"])],
        "movimen": [("conta", "contacx", *accounts)],
        "moviban": [("conta", "cc", *accounts)],
    }[name]
    branch = "codempresaorigem" if name == "moviban" else "codempresa"
    reasons = ["filial"]
    rows = _lacking(rows, [branch], t.filiais, ["codempresa"], "_filial")
    if name in ("pedidoi", "encefat"):
        rows = _lacking(rows, ORDER_KEY, t.pedidoc, ORDER_KEY, "_pedido")
        reasons.append("pedido")
    for reason, column, known, keys in checks:
        rows = _lacking(rows, [column], known, keys, f"_{reason}")
        reasons.append(reason)
    if name == "docurec":
        # Receivables outside any agreement need neither an agreement nor its account.
        booked = _lacking(agreements, ["contacxaretencao"], *accounts, "_sem").where("NOT _sem")
        rows = _lacking(rows, ["codvinculo"], booked, ["codigo"], "_conta")
        rows = rows.withColumns({c: F.col(c) & card_receivable() for c in ("_acordo", "_conta")})
        reasons.append("conta")
    first = reduce(lambda rest, reason: F.when(F.col(f"_{reason}"), reason).otherwise(rest), reversed(reasons), F.lit(PUBLISHED))
    return rows.select(*SCHEMAS[name].fieldNames(), first.alias(REASON))


def _written(t: Tables, target: str, name: str) -> DataFrame:
    schema = StructType([*SCHEMAS[name].fields, StructField(REASON, StringType())])
    return t.spark.read.schema(schema).parquet(f"{target}/{name}")


def publish_reportable_tables(t: Tables, target: str) -> DataFrame:
    """Write every fact table by reason below ``target``; return the rows of each table and reason."""

    def publish(name: str) -> None:
        with_reason(t, name).write.partitionBy(REASON).parquet(f"{target}/{name}")

    with ThreadPoolExecutor(len(FACTS)) as pool:
        list(pool.map(publish, FACTS))
    counts = [
        _written(t, target, name).groupBy(REASON).agg(F.count("*").alias("linhas")).select(F.lit(name).alias("tabela"), REASON, "linhas")
        for name in FACTS
    ]
    return reduce(DataFrame.unionByName, counts)


def published_tables(t: Tables, target: str) -> Tables:
    """The tables with the published rows in place of the fact tables."""
    return t.replace(**{name: _written(t, target, name).where(F.col(REASON) == PUBLISHED).drop(REASON) for name in FACTS})
