"""Tenant and user registry documents.

A registry is a JSON document holding one array of records, ``{"companies": [...]}`` or
``{"users": [...]}``; records have no unique key, so each keeps its array position
``pos`` (0-based) for first-match rules.  A document is a single JSON value and is parsed
by one task; it is turned into rows at once.  Snapshots written here are JSON Lines (one
record per line, ``pos`` included), which split across tasks and read back the same way.

Passwords are never read: the user schema leaves them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

COMPANY = StructType(
    [
        StructField("nome", StringType()),
        StructField("cnpj", StringType()),
        StructField("urlapi", StringType()),
        # Settings of mixed JSON types, all read as text.
        StructField("config", MapType(StringType(), StringType())),
    ]
)
USER = StructType(
    [
        StructField("username", StringType()),
        StructField("email", StringType()),
        StructField("is_admin", BooleanType()),
        StructField("empresas_vinculos", ArrayType(StringType())),
    ]
)
DOCUMENTS = {"companies": COMPANY, "users": USER}


def _read(spark: SparkSession, path: str, kind: str, layout: str) -> DataFrame:
    record = DOCUMENTS[kind]
    if layout == "document":
        document_schema = StructType([StructField(kind, ArrayType(record))])
        document = spark.read.schema(document_schema).option("multiLine", True).option("mode", "FAILFAST").json(path)
        return document.select(F.posexplode(kind).alias("pos", "r")).select(F.col("pos").cast("bigint"), "r.*")
    if layout == "lines":
        return spark.read.schema(StructType([StructField("pos", LongType()), *record.fields])).option("mode", "FAILFAST").json(path)
    raise ValueError(f"unknown registry layout {layout!r}")


def read_companies(spark: SparkSession, path: str, layout: str = "document") -> DataFrame:
    """The company registry as rows: ``pos, nome, cnpj, urlapi, config``.

    ``layout`` is ``"document"`` for the registry document or ``"lines"`` for a snapshot
    written by :func:`write_registry`.
    """
    return _read(spark, path, "companies", layout)


def read_users(spark: SparkSession, path: str, layout: str = "document") -> DataFrame:
    """The user registry as rows: ``pos, username, email, is_admin, empresas_vinculos``."""
    return _read(spark, path, "users", layout)


def write_registry(registry: DataFrame, path: str, read_from: str | None = None) -> str:
    """Write a whole registry snapshot to a new location and return it.

    The write refuses an existing path, so it can never replace the document it was read
    from while that is still being read; ``read_from`` makes the check explicit.
    """
    if read_from is not None and path.rstrip("/") == read_from.rstrip("/"):
        raise ValueError("a registry snapshot must go to a new location, not the one being read")
    registry.orderBy("pos").write.mode("errorifexists").json(path)
    return path
