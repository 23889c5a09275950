"""Periodic runs of words: stretches in which a short passage repeats at least four times.

A run is a stretch whose words equal those one period further on, of six words and four
periods at least, that cannot grow on either side.  It is found by block convolution:

1. At every scale the text is cut into blocks of 1, 2, 4, ... words.  A run whose period is
   two to four blocks long covers at least five whole blocks, and each of them occurs again
   one period later.
2. The sum of squared differences between a block and every place of the window after it is
   one convolution, taken exactly by number-theoretic transforms: where it is zero, the block
   occurs.  So many primes are used that their product exceeds the largest possible sum.
3. Five blocks in a row that recur at one distance seed a run, which then grows by less than
   a block on either side.

Blocks with a word that does not recur within reach, or deep inside a run of a much shorter
period, cannot take part and are not transformed.  Words of different texts never match, so
many short texts are searched as one.

Null and empty texts have no words and no runs; repeated rows are treated alike; an empty
table stays empty; other columns are kept.  One text is one task's work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeledger.llm.words import SPACED, mix, slices, words_of

LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Blocks that a run of four periods covers in full, its last period aside.
CHAIN = 5
#: Primes below 2**31 that are 1 modulo 2**25, each with a generator of its units.
PRIMES = ((2013265921, 31), (1811939329, 13), (2113929217, 5))
#: Numbers in one batch of transforms, and words compared at once.
BATCH = 1 << 15
_ODD = np.uint64(0xD6E8FEB86659FD93)


def _turns(prime: int, generator: int, size: int, back: bool = False) -> np.ndarray:
    """The first half of the powers of a root of unity of the given order."""
    root = pow(generator, (prime - 1) // size, prime)
    if back:
        root = pow(root, -1, prime)
    out = np.ones(max(size // 2, 1), np.uint64)
    step = 1
    while step < len(out):
        out[step : 2 * step] = out[:step] * np.uint64(pow(root, step, prime)) % np.uint64(prime)
        step *= 2
    return out


def _transform(numbers: np.ndarray, prime: int, turns: np.ndarray, spare: np.ndarray) -> None:
    """Transform every column in place; the result is in bit-reversed order."""
    p, half = np.uint64(prime), len(numbers) // 2
    while half:
        low, high = np.moveaxis(numbers.reshape(-1, 2, half, numbers.shape[1]), 1, 0)
        apart, whole = spare.reshape(2, *low.shape)
        np.subtract(low, high, out=apart)
        apart += p
        low += high
        np.subtract(low, p, out=whole)
        np.minimum(low, whole, out=low)
        apart *= turns[:: len(turns) // half, None]
        np.floor_divide(apart, p, out=whole)
        whole *= p
        np.subtract(apart, whole, out=high)
        half //= 2


def _restore(numbers: np.ndarray, prime: int, turns: np.ndarray, spare: np.ndarray) -> None:
    """Undo ``_transform``, but for a factor of the columns' length."""
    p, half = np.uint64(prime), 1
    while half < len(numbers):
        low, high = np.moveaxis(numbers.reshape(-1, 2, half, numbers.shape[1]), 1, 0)
        turned, whole = spare.reshape(2, *low.shape)
        np.multiply(high, turns[:: len(turns) // half, None], out=turned)
        np.floor_divide(turned, p, out=whole)
        whole *= p
        turned -= whole
        np.subtract(low, turned, out=high)
        high += p
        low += turned
        for part in (low, high):
            np.subtract(part, p, out=whole)
            np.minimum(part, whole, out=part)
        half *= 2


def _differences(blocks: np.ndarray, spans: np.ndarray, places: int, prime: int, generator: int) -> np.ndarray:
    """Sums of squared differences, modulo a prime, of each block at the first places of its span.

    Blocks and spans are columns.
    """
    length, p = len(blocks), np.uint64(prime)
    size = 4 * length
    one, two = (np.zeros((size, blocks.shape[1]), np.uint64) for _ in range(2))
    one[-np.arange(length)] = blocks % p
    two[: len(spans)] = spans % p
    squares = np.zeros((len(spans) + 1, blocks.shape[1]), np.uint64)
    np.cumsum(two[: len(spans)] ** 2 % p, axis=0, out=squares[1:])
    own = (one**2 % p).sum(axis=0) % p
    turns, spare = _turns(prime, generator, size), np.empty(one.size, np.uint64)
    _transform(one, prime, turns, spare)
    _transform(two, prime, turns, spare)
    one *= two
    one %= p
    _restore(one, prime, _turns(prime, generator, size, back=True), spare)
    twice = one[:places] * np.uint64(2 * pow(size, -1, prime) % prime) % p
    moving = (squares[length:] - squares[:-length])[:places] % p
    return (own + moving + (p - twice)) % p


def _occurrences(ids: np.ndarray, blocks: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """(block, distance) of every exact occurrence of a block ``low`` to ``high`` - 1 words after it."""
    largest = size * int(ids[-1]) ** 2  # ids grow towards the end of the padding
    found = []
    many = max(BATCH // (4 * size), min(8, 16 * BATCH // size), 1)
    for at in range(0, len(blocks), many):
        some = blocks[at : at + many]
        # A span has one number more than the last place needs.
        own, after = (ids[some * size + np.arange(*ends)[:, None]] for ends in ((0, size), (low, high + size - 1)))
        column, proven = np.arange(len(some)), 1
        same = np.ones((high - low, len(some)), bool)
        for prime, generator in PRIMES:
            same[:, column] &= _differences(own[:, column], after[:, column], high - low, prime, generator) == 0
            column, proven = np.flatnonzero(same.any(axis=0)), proven * prime
            if proven > largest or not len(column):
                break
        place, column = np.nonzero(same)
        found.append((some[column], place + low))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _grown(ids: np.ndarray, at: np.ndarray, distance: np.ndarray, size: int, step: int) -> np.ndarray:
    """How many words from ``at`` on, in steps of 1 or -1, equal those at the distance; below ``size``."""
    out = np.zeros(len(at), np.int64)
    many = max(1, BATCH // size)
    for some in range(0, len(at), many):
        part = slice(some, some + many)
        places = at[part, None] + step * np.arange(size)
        unlike = (places < 0) | (ids[places] != ids[places + distance[part, None]])
        unlike[:, -1] = True
        out[part] = unlike.argmax(axis=1)
    return out


def _inside(found: list[np.ndarray], size: int, blocks: int) -> np.ndarray:
    """Blocks that lie, with all places looked at, in a run of a period up to the block's size."""
    edges = np.zeros(blocks + 1, np.int64)
    for start, end, period in found:
        first, stop = -(-start // size), (end - 5 * size) // size + 1
        deep = (period <= size) & (stop > first)
        np.add.at(edges, first[deep], 1)
        np.add.at(edges, stop[deep], -1)
    return np.cumsum(edges[:-1]) > 0


def word_runs(words: np.ndarray) -> np.ndarray:
    """(start, end, period) of all runs in a sequence of hashed words, by start, then period."""
    count = len(words)
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    ids = np.zeros(2 * count + 8, np.int64)
    ids[order[1:]] = np.cumsum(~again)
    ids[count:] = count + np.arange(count + 8)  # words beyond the end are all different
    reach = np.full(count, 2 * count + 8)
    reach[order[:-1][again]] = np.diff(order)[again]
    found, size = [], 1
    while len(reach) >= CHAIN:
        low, high = max(1, 2 * size - (size == 1)), 4 * size
        able = (reach < high) & ~_inside(found, size, len(reach))
        chained = np.convolve(able, np.ones(CHAIN, np.int64)) == CHAIN
        near = np.convolve(chained, np.ones(CHAIN, np.int64))[CHAIN - 1 :][: len(able)] > 0
        blocks = np.flatnonzero(near)
        if len(blocks):
            block, distance = _occurrences(ids, blocks, size, low, high)
            order = np.lexsort((block, distance))
            block, distance = block[order], distance[order]
            new = np.append(True, (np.diff(block) != 1) | (np.diff(distance) != 0))[: len(block)]
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(block)) - 1
            first, last = (x[last - first >= CHAIN - 1] for x in (first, last))
            start, end, period = block[first] * size, (block[last] + 1) * size, distance[first]
            start = start - _grown(ids, start - 1, period, size, -1)
            end = end + _grown(ids, end, period, size, 1) + period
            long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            found.append(np.stack([start, end, period])[:, long])
        reach = np.maximum(reach[: len(reach) // 2 * 2 : 2], reach[1::2])
        size *= 2
    runs = np.concatenate([*found, np.empty((3, 0), np.int64)], axis=1).T
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch found with several periods has the smallest; the others are its multiples.
    first = np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(texts: pa.Array) -> tuple[list, list, list]:
    """Per text: number of words, runs, and the text with one period left of every run."""
    words = words_of(texts, SPACED, lower=False)
    runs = word_runs(mix(words.key + words.row.astype(np.uint64) * _ODD))
    edges = np.zeros(len(words.key) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    kept = np.cumsum(edges[:-1]) == 0
    owner = np.searchsorted(runs[:, 0], words.first)
    listed, collapsed = [], []
    for i, (first, end) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        listed.append(
            [
                {"start": int(a - first), "length": int(b - a), "period": int(period)}
                for a, b, period in runs[owner[i] : owner[i + 1]]
            ]
        )
        parts = words.data[words.offsets[i] : words.offsets[i + 1]].tobytes().split()
        collapsed.append(b" ".join(compress(parts, kept[first:end]) if listed[-1] else parts))
    return words.counts, listed, collapsed


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def without_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row with ``n_words``, its ``runs`` and ``collapsed``, the text without their repeats.

    Runs are in order of start, then period.  Of each, the first period stays; the words
    left are joined by single spaces.  Columns of these names are replaced.
    """
    names = ("n_words", "runs", "collapsed")
    others = [c for c in docs.columns if c not in (*names, text)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                counts, runs, collapsed = _searched(part.column(len(others)))
                found = [pa.array(counts, pa.int64()), pa.array(runs, _RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *found], names=[*others, *names])

    rows = docs.select(*(docs[c] for c in others), docs[text].cast("string").alias("_text"))
    added = StructType.fromDDL("n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    schema = StructType([*docs.select(*others).schema.fields, *added.fields])
    return rows.mapInArrow(search, schema)


def strongest_run(runs: str = "runs") -> Column:
    """Of an array of runs, the one with most periods; of equals the first, then the shortest period."""

    def order(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        ahead = F.when(more != 0, more).when(a["start"] != b["start"], a["start"] - b["start"])
        return F.signum(ahead.otherwise(a["period"] - b["period"])).cast("int")

    return F.get(F.array_sort(runs, order), F.lit(0))
