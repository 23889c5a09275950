"""Turning columns of a wide row into ordered (label, value) rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_unpivot(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[tuple[str, str]],
    label_col: str,
    value_col: str,
    value_type: str,
    order_col: str = "ordem",
) -> DataFrame:
    """One row per (id row, listed column), with the label and a 1-based position.

    ``columns`` lists (label, source column) in display order.  The values are cast to one
    type so that money and counts can share a column.  This is a narrow per-row expansion
    (``inline`` of an array of structs), so it never shuffles.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(position).cast("int").alias(order_col),
                F.lit(label).alias(label_col),
                F.col(source).cast(value_type).alias(value_col),
            )
            for position, (label, source) in enumerate(columns, start=1)
        ]
    )
    return df.select(*ids, F.inline(entries))
