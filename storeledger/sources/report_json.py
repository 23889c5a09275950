"""Saved report files: JSON arrays of row objects with upper-case keys.

Amounts may be a JSON number in one object and a decimal string in another; both read
as text and are cast to the declared type, so text that is not a number fails the job
(ANSI cast) instead of turning into NULL.  A damaged file fails it, too.  Codes stay text and keep leading zeros.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, StructField, StructType

# Column types of the expense report as saved.
EXPENSE_REPORT_TYPES: dict[str, DataType] = {
    "FILIAL": StringType(),
    "CONTACX": StringType(),
    "DESCRICAO": StringType(),
    "TOTAL": DecimalType(18, 4),
}


def read_report_json(spark: SparkSession, path: str, types: Mapping[str, DataType] = EXPENSE_REPORT_TYPES) -> DataFrame:
    """One row per object of the saved arrays, each column cast to ``types``."""
    as_text = StructType([StructField(name, StringType()) for name in types])
    raw = spark.read.schema(as_text).option("multiLine", True).option("mode", "FAILFAST").json(path)
    return raw.select([F.col(name).cast(dtype).alias(name) for name, dtype in types.items()])
