"""Shards of near-equal bytes by histogram sort: splitters first, then one exchange.

Every row has a place, a 63-bit number made of hashes of the ordering columns.  Exact
bytes are counted per leading bits of the places; the range around each wanted boundary is
then counted again with eight bits more, until the boundary is within tolerance or parts
single places.  Only then do rows move, once, to the range they belong to.

Rows that agree in the first ordering column lie side by side; a group at a boundary runs over
into the next shard.  Null sizes count as 0, nulls in ordering columns are values like
any other, and an empty table has no shards.  Shards are larger or smaller than the mean by
no more than the tolerance or the bytes of one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.session import shared_dir

PLACE_BITS = 63
BITS_A_ROUND = 9
#: A splitter is settled if it misses its target by this share of a shard at most.
TOLERANCE = 0.001
#: Ranges that are sorted on their own have about so many bytes, and are at most so many.
RANGE_BYTES, MOST_RANGES = 128 << 20, 4096


def _place(first: Column, second: Column) -> Column:
    """31 bits from the first column, then 32 from the second."""
    head = F.shiftrightunsigned(F.xxhash64(first), 33)
    return F.shiftleft(head, 32) + F.shiftrightunsigned(F.xxhash64(second), 32)


def _splitters(sizes: DataFrame, targets: list[float], slack: float) -> list[int]:
    """For each target the place with about so many bytes below it; ``sizes``: place, size."""
    # Of each target still open: leading bits of its range, bytes below the range.
    open_at: dict[int, tuple[int, int]] = {i: (0, 0) for i in range(len(targets))}
    found, known = [0] * len(targets), 0
    while open_at:
        bits = min(BITS_A_ROUND, PLACE_BITS - known)
        rest = PLACE_BITS - known - bits
        heads = sorted({head for head, _ in open_at.values()})
        counted = (
            sizes.where(F.shiftright("place", PLACE_BITS - known).isin(heads) if known else F.lit(True))
            .groupBy(F.shiftright("place", rest).alias("head"))
            .agg(F.sum("size").alias("bytes"))
            .collect()
        )
        cells: dict[int, list[tuple[int, int]]] = {}
        for head, size in sorted(map(tuple, counted)):
            cells.setdefault(head >> bits, []).append((head, size))
        known += bits
        for i, (head, below) in list(open_at.items()):
            for cell, size in cells[head]:
                if below + size >= targets[i]:
                    break
                below += size
            over = below + size - targets[i]
            if min(over, targets[i] - below) <= slack or known == PLACE_BITS:
                found[i] = (cell + (over < targets[i] - below)) << rest
                del open_at[i]
            else:
                open_at[i] = (cell, below)
    return found


def _range_of(place: Column, splitters: list[int]) -> Column:
    """How many splitters are at or below a place, by bisection."""
    if not splitters:
        return F.lit(0)
    steps = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]
    last, bounds = len(splitters), F.array(*map(F.lit, splitters)) if len(splitters) < 64 else None
    if bounds is None:
        bounds = F.from_json(F.lit(str(splitters)), "array<bigint>")
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda at, step: F.when((at + step <= last) & (F.get(bounds, at + step - 1) <= place), at + step).otherwise(at),
    )


def byte_shards(rows: DataFrame, shards: int, size: str, order: tuple[str, str]) -> DataFrame:
    """The rows with ``shard`` (0 to shards - 1) and ``slot``, gapless from 0 in each shard.

    Columns of these two names that the rows have already are replaced.
    """
    shared_dir(rows.sparkSession)
    placed = rows.select(
        F.struct(*[rows[c] for c in rows.columns if c not in ("shard", "slot")]).alias("row"),
        _place(rows[order[0]], rows[order[1]]).alias("place"),
        F.coalesce(rows[size], F.lit(0)).cast("long").alias("size"),
    )
    sizes = placed.select("place", "size").checkpoint()
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    each = max(1, min(MOST_RANGES // shards, round(total / shards / RANGE_BYTES)))
    ranges = each * shards
    slack = TOLERANCE * total / shards
    splitters = _splitters(sizes, [total * i / ranges for i in range(1, ranges)], slack) if total else []
    number = _range_of(F.col("place"), splitters)
    starts, filled = [0] * ranges, dict.fromkeys(range(shards), 0)
    for part, count in sorted(map(tuple, sizes.groupBy(number.alias("range")).count().collect())):
        starts[part], filled[part // each] = filled[part // each], filled[part // each] + count
    inside = Window.partitionBy("range").orderBy("place", F.xxhash64("row"))
    return (
        placed.withColumn("range", number)
        .withColumn("slot", F.row_number().over(inside) - 1)
        .select(
            "row.*",
            F.floor(F.col("range") / each).cast("int").alias("shard"),
            (F.get(F.from_json(F.lit(str(starts)), "array<bigint>"), F.col("range")) + F.col("slot")).alias("slot"),
        )
    )
