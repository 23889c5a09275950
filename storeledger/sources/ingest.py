"""Ingest of the raw business-table extracts into typed Parquet tables.

Each extract is checked against its declared schema (a missing column fails the job, a
value that does not cast fails it under ANSI casting) and written unchanged: no row is
dropped, merged or deduplicated, text keeps its case, accents and spaces.  Fact tables
are range-partitioned and sorted on the date the reports filter by and the branch, so
each written file covers a narrow date range and the Parquet min/max statistics let a
period or branch filter skip most files and row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.sources.schemas import BUSINESS_TABLES, SCHEMAS
from storeledger.sources.tables import read_table, table_path

# The columns each fact table is clustered on when written: the date reports filter by,
# then the branch, so a period or branch filter skips files and row groups.
CLUSTER_COLUMNS = {
    "pedidoc": ("datapedido", "codempresa"),
    "pedidoi": ("codempresa", "codpedido"),
    "encefat": ("dt_movimento", "codempresa"),
    "creditos": ("datamovimento", "codempresa"),
    "docurec": ("dt_emissao", "codempresa"),
    "movimen": ("dt_movimento", "codempresa"),
    "moviban": ("datamov", "codempresaorigem"),
}


# The extracts delivered by the order, settlement, credit and ledger system.  Product
# groups come with the product catalogue and can be ingested by name the same way.
EXTRACT_TABLES = tuple(BUSINESS_TABLES)


class SchemaMismatch(ValueError):
    """An extract lacks a declared column."""


def typed_extract(spark: SparkSession, source: str, name: str) -> DataFrame:
    """An extract with every declared column cast to its declared type."""
    raw = spark.read.parquet(table_path(source, name))
    present = {c.lower(): c for c in raw.columns}
    missing = [f.name for f in SCHEMAS[name].fields if f.name.lower() not in present]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing}")
    return raw.select([F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def write_typed(df: DataFrame, target: str, name: str) -> None:
    columns = CLUSTER_COLUMNS.get(name)
    if columns:
        df = df.repartitionByRange(*columns).sortWithinPartitions(*columns)
    df.write.mode("errorifexists").parquet(table_path(target, name))


def table_counts(spark: SparkSession, target: str, names=BUSINESS_TABLES) -> DataFrame:
    """Rows and repeated rows (rows minus distinct rows, NULLs equal) of each written table."""
    parts = []
    for name in names:
        written = read_table(spark, target, name)
        per_row = written.groupBy(*written.columns).agg(F.count(F.lit(1)).alias("copias"))
        parts.append(
            per_row.agg(
                F.coalesce(F.sum("copias"), F.lit(0)).cast("bigint").alias("linhas"),
                F.count(F.lit(1)).alias("distintas"),
            ).select(F.lit(name).alias("tabela"), "linhas", (F.col("linhas") - F.col("distintas")).alias("repetidas"))
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def load_business_tables(spark: SparkSession, source: str, target: str, names=BUSINESS_TABLES) -> DataFrame:
    """Ingest every business table of ``source`` into ``target``; report their row counts.

    ``target`` must not hold the tables yet: nothing is replaced.  The counts are taken
    from the written tables, so they prove what was stored.
    """
    for name in names:
        write_typed(typed_extract(spark, source, name), target, name)
    return table_counts(spark, target, names)
