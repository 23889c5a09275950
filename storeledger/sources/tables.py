"""Reading the business tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from storeledger.sources.schemas import BUSINESS_TABLES, SCHEMAS


def table_path(source: str, name: str) -> str:
    """Location of one table below a source folder: ``<source>/<name>.parquet``."""
    return f"{source.rstrip('/')}/{name}.parquet"


# Tables whose columns were found to be as declared, by application and path.  Looking costs
# several times as much as opening a table, and a report opens up to eight.
_AS_DECLARED: set[tuple[str, str]] = set()


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One business table with its declared columns; a missing one is an error, not NULL.

    The columns are checked, in one file's footer, when an application first opens the table.
    """
    path = table_path(source, name)
    table = (spark.sparkContext.applicationId, path)
    if table not in _AS_DECLARED:
        found = spark.read.parquet(path)
        types = {field.name: field.dataType for field in found.schema}
        missing = [field.name for field in SCHEMAS[name] if field.name not in types]
        if missing:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
        if any(types[field.name] != field.dataType for field in SCHEMAS[name]):
            return found.select([found[field.name].cast(field.dataType).alias(field.name) for field in SCHEMAS[name]])
        _AS_DECLARED.add(table)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """The business tables of one source, read lazily on first use.

    Individual tables can be swapped for other DataFrames of the same shape, for example
    a hand-made fixture or a corrected extract, with :meth:`replace`, and cut to some rows
    with :meth:`restrict`; a table is only opened when a report uses it.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        conditions: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.source = source
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._conditions: dict[str, Column] = dict(conditions or {})
        self._restricted: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS:
                raise KeyError(name)
            if self.source is None:
                raise KeyError(f"table {name} was not given and there is no source folder")
            self._frames[name] = read_table(self.spark, self.source, name)
        if name not in self._conditions:
            return self._frames[name]
        if name not in self._restricted:
            self._restricted[name] = self._frames[name].where(self._conditions[name])
        return self._restricted[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> Tables:
        """A copy of these tables with some of them replaced (row conditions still apply)."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.source, merged, self._conditions)

    def restrict(self, **conditions: Column) -> Tables:
        """A copy of these tables whose named tables keep only rows meeting a condition."""
        merged = dict(self._conditions)
        for name, condition in conditions.items():
            merged[name] = merged[name] & condition if name in merged else condition
        return Tables(self.spark, self.source, self._frames, merged)


def load_tables(spark: SparkSession, source: str) -> Tables:
    """The business tables of a source folder."""
    return Tables(spark, source)


__all__ = ["BUSINESS_TABLES", "Tables", "load_tables", "read_table", "table_path"]
