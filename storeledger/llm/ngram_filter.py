"""Language-model scores from n-gram counts kept in a log-frequency Bloom filter.

Words and word pairs of the training documents are counted exactly, then stored by the
logarithm of their count: an n-gram of level q is put into the filter q times, as (n-gram, 1)
to (n-gram, q), and its count is read back by asking for level after level until one is
missing.  The filter grows with the corpus.  It is cut into segments by hash, each built by
one task and stored in the shared folder.  A filter of moderate size travels to the workers;
of a larger one the segments stay apart, and the n-grams to look up travel to them.  Scores
are the same either way.

A document's ``score`` is the log10 probability of its words and an end mark, each given the
word before: pair counts smoothed by word counts.  ``base_score`` uses exact counts of single
words: frequent words travel as a table, the others are looked up by a join.

Null and empty texts consist of the end mark.  Without training documents all counts are 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.words import SPACED, mix, slices, words_of
from storeledger.session import shared_dir

#: Filter size in bytes for each stored level of an n-gram.
BYTES_A_LEVEL = 1.0
#: Filters up to this size travel to the workers.
MOST_BYTES = 128 << 20
#: Text bytes whose n-grams one segment holds.
SEGMENT_TEXT = 4 << 20
#: Text bytes that are scored at a time.
PART_TEXT = 2 << 20
#: Words whose exact counts travel to the workers, at most; words seen once never do.
MOST_WORDS = 2_000_000
#: Share of a word's probability that its pair with the word before has; the rest is its own.
PAIR_SHARE = 0.3
_BEGIN, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_PAIR, _WORD = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, key, key before) of each text's words and its end mark."""
    words = words_of(texts, SPACED)
    count = len(texts)
    key = np.full(len(words.key) + count, _END)
    key[np.arange(len(words.key)) + words.row] = words.key
    row = np.repeat(np.arange(count), words.counts + 1)
    before = np.roll(key, 1)
    before[words.first[:-1] + np.arange(count)] = _BEGIN
    return row, key, before


def _pair_keys(before: np.ndarray, key: np.ndarray) -> np.ndarray:
    return mix(before * _PAIR + key)


def _segment(keys: np.ndarray, segments: int) -> np.ndarray:
    return (((keys >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)).astype(np.int64)


def _cell(keys: np.ndarray, level: np.ndarray | int, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Place in a segment of ``size`` 64-bit cells, and the three bits there."""
    bits = mix(keys + np.asarray(level).astype(np.uint64) * _WORD)
    place = ((bits >> np.uint64(32)) * np.asarray(size).astype(np.uint64)) >> np.uint64(32)
    one = np.uint64(1)
    mask = one << (bits & np.uint64(63))
    mask |= one << ((bits >> np.uint64(6)) & np.uint64(63))
    mask |= one << ((bits >> np.uint64(12)) & np.uint64(63))
    return place.astype(np.int64), mask


def _filled(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The filter segment of some n-grams."""
    levels = np.frexp(counts.astype(float))[1]
    cells = np.zeros(max(1, int(levels.sum() * BYTES_A_LEVEL / 8)), np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        place, mask = _cell(keys[levels >= level], level, len(cells))
        np.bitwise_or.at(cells, place, mask)
    return cells


def _count_of(keys: np.ndarray, cells: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Counts read from the filter: the middle of the highest level found without a gap."""
    segment = _segment(keys, len(starts) - 1)
    start, size = starts[segment], starts[segment + 1] - starts[segment]
    levels, asked, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
    while len(asked):
        level += 1
        place, mask = _cell(keys[asked], level, size[asked])
        asked = asked[(cells[start[asked] + place] & mask) == mask]
        levels[asked] = level
    return np.where(levels < 2, levels, 0.75 * 2.0**levels)


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first, dtype=np.uint64) if len(first) else counts


def _by_segment(keys: np.ndarray, segments: int, *columns: np.ndarray) -> list[pa.Array]:
    """The segments that sorted keys fall into, and each column's bytes for each of them."""
    found, first = np.unique(_segment(keys, segments), return_index=True)
    edges = [*first.tolist(), len(keys)]
    packed = [pa.array([x[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)], pa.binary()) for x in columns]
    return [pa.array(found, pa.int64()), *packed]


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _ngrams(part: pa.Array) -> np.ndarray:
    """Keys of all words and pairs of some texts, and of their beginnings."""
    _, key, before = _tokens(part)
    return np.concatenate([_pair_keys(before, key), mix(key), np.repeat(mix(_BEGIN[None]), len(part))])


def ngram_filter(texts: DataFrame, segments: int) -> DataFrame:
    """The filter over all words and pairs of ``texts.text``: ``cells`` by ``segment``, stored."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = _ngrams(part.column(0))
                keys, counts = _merged(found, np.ones(len(found), np.uint32))
                packed = _by_segment(keys, segments, keys, counts.astype(np.uint32))
                yield pa.RecordBatch.from_arrays(packed, names=["segment", "keys", "counts"])

    def build(group: pa.Table) -> pa.Table:
        cells = _filled(*_merged(_joined(group.column("keys"), np.uint64), _joined(group.column("counts"), np.uint32)))
        return pa.table({"segment": group.column("segment").slice(0, 1), "cells": pa.array([cells.tobytes()])})

    packed = texts.select("text").mapInArrow(count, "segment long, keys binary, counts binary")
    return packed.groupBy("segment").applyInArrow(build, "segment long, cells binary").checkpoint()


def _whole_filter(stored: DataFrame, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """(cells, starts of segments) of a stored filter."""
    table = stored.toArrow()
    found = dict(zip(table.column("segment").to_pylist(), table.column("cells").to_pylist(), strict=True))
    parts = [np.frombuffer(found.get(i, bytes(8)), np.uint64) for i in range(segments)]
    return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])


def _in_parts(rows: DataFrame) -> DataFrame:
    """The rows with ``part``, a number that neighbours share whose texts are scored together, stored."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 32
        for part in (part for batch in batches for part in slices(batch, "text", PART_TEXT)):
            at += 1
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.full(part.num_rows, at))], names=names)

    names = [*rows.columns, "part"]
    fields = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(number, f"{fields}, part long").checkpoint()


def _looked_up(parts: DataFrame, stored: DataFrame, segments: int) -> DataFrame:
    """Filter counts of the n-grams of each part, found where the segments are."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for a, b in zip(edges, edges[1:], strict=False):
                if a < b:
                    keys = np.unique(_ngrams(batch.column(1).slice(a, b - a)))
                    segment, packed = _by_segment(keys, segments, keys)
                    part = pa.array(np.full(len(segment), numbers[a]))
                    yield pa.RecordBatch.from_arrays([part, segment, packed], names=["part", "segment", "keys"])

    def answer(asked: pa.Table, segment: pa.Table) -> pa.Table:
        cells = _joined(segment.column("cells"), np.uint64) if segment.num_rows else np.zeros(1, np.uint64)
        keys = _joined(asked.column("keys"), np.uint64)
        # A single segment holds them all, so its number does not matter here.
        counts = _count_of(keys, cells, np.array([0, len(cells)])).astype(np.float64)
        ends = np.cumsum([len(x) // 8 for x in asked.column("keys").to_pylist()])
        found = [x.tobytes() for x in np.split(counts, ends[:-1])] if len(ends) else []
        return pa.table({"part": asked.column("part"), "keys": asked.column("keys"), "counts": pa.array(found, pa.binary())})

    asked = parts.select("part", "text").mapInArrow(ask, "part long, segment long, keys binary")
    return (
        asked.groupBy("segment")
        .cogroup(stored.groupBy("segment"))
        .applyInArrow(answer, "part long, keys binary, counts binary")
    )


def word_counts(texts: DataFrame) -> DataFrame:
    """Exact count ``n`` of every word, and of the end mark, by ``word`` (a 64-bit key)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                keys, counts = np.unique(_tokens(part.column(0))[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document with a model of those for which ``training`` is true."""
    spark = docs.sparkSession
    shared_dir(spark)
    rows = docs.select(docs[key].alias("key"), training.alias("training"), docs[text].alias("text"))
    taught = rows.where("training")
    size = taught.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    segments = int(size // SEGMENT_TEXT) + 1
    stored = ngram_filter(taught, segments)
    travels = (stored.agg(F.sum(F.octet_length("cells"))).first()[0] or 0) <= MOST_BYTES
    counts = word_counts(taught).checkpoint()
    by_level = counts.groupBy(F.floor(F.log2("n")).alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("n"))
    levels = sorted(map(tuple, by_level.collect()), reverse=True)
    vocabulary, total = sum(x[1] for x in levels), sum(x[2] for x in levels)
    least, taken = 1 << 62, 0
    for level, words, _ in levels:
        taken += words
        if taken > MOST_WORDS or level == 0:
            break
        least = 1 << level
    table = counts.where(F.col("n") >= least).toArrow()
    known, times = table.column("word").to_numpy().view(np.uint64), table.column("n").to_numpy()
    order = np.argsort(known)
    whole = _whole_filter(stored, segments) if travels else None
    # Plain arrays, which a worker loads once for all its tasks.
    shared = spark.sparkContext.broadcast((whole, known[order], times[order].astype(np.int64)))
    del whole, table, known, times

    def scores(part: pa.RecordBatch, count_of: Callable[[np.ndarray], np.ndarray]) -> pa.RecordBatch:
        _, known, times = shared.value
        row, token, before = _tokens(part.column(2))
        words, which = np.unique(token, return_inverse=True)
        place = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
        exact = np.where(known[place] == words, times[place], 0) if len(known) else np.zeros(len(words), np.int64)
        rough = count_of(mix(words))
        start = count_of(mix(_BEGIN[None]))[0]
        context = np.where(before == _BEGIN, start, np.roll(rough[which], 1))
        own = (rough[which] + 1) / (total + vocabulary + 1)
        pairs = np.minimum(count_of(_pair_keys(before, token)), np.minimum(context, rough[which]))
        share = np.where(context > 0, PAIR_SHARE, 0)
        chance = np.log10(share * pairs / np.maximum(context, 1) + (1 - share) * own)
        found, n = exact[which], part.num_rows
        rare = found == 0
        ends = np.concatenate([[0], np.cumsum(np.bincount(row[rare], minlength=n))])
        return pa.RecordBatch.from_arrays(
            [
                part.column(0),
                part.column(1),
                pa.array(np.bincount(row, minlength=n)),
                pa.array(np.bincount(row[~rare], minlength=n)),
                pa.array(np.bincount(row, np.log10(found + 1), minlength=n)),
                pa.array(np.bincount(row, chance, minlength=n)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(token[rare].view(np.int64))),
            ],
            names=["key", "training", "n_tokens", "n_known", "base", "score", "rare"],
        )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, starts = shared.value[0]
        for batch in batches:
            for part in slices(batch, "text", PART_TEXT):
                yield scores(part, lambda keys: _count_of(keys, cells, starts))

    def score_part(part: pa.Table, answers: pa.Table) -> pa.Table:
        keys, counts = _joined(answers.column("keys"), np.uint64), _joined(answers.column("counts"), np.float64)
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        batches = part.select(["key", "training", "text"]).combine_chunks().to_batches()
        return pa.Table.from_batches([scores(x, lambda asked: counts[np.searchsorted(keys, asked)]) for x in batches])

    kind = dict(rows.dtypes)["key"]
    result = f"key {kind}, training boolean, n_tokens long, n_known long, base double, score double, rare array<long>"
    if travels:
        scored = rows.mapInArrow(score, result)
    else:
        parts = _in_parts(rows)
        answers = _looked_up(parts, stored, segments)
        scored = parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score_part, result)
    scored = scored.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    others = (
        scored.select("at", F.explode("rare").alias("word"))
        .join(counts.where(F.col("n") < least), "word")
        .groupBy("at")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_base"))
    )
    width = float(np.log10(total + vocabulary + 1))
    return scored.join(others, "at", "left").select(
        F.col("key").alias(key),
        "training",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * width).alias("base_score"),
        "score",
    )
