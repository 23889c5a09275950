"""Near copies of documents, by weighted sampling of shingles and checked similarity.

A text is the multiset of its runs of five words.  A run weighs more the rarer its words
are in the corpus; two texts are near copies if their weighted Jaccard similarity, the
shared weight over the joint weight, is 0.8 or more.

1. Document frequencies of words, in a table of fixed size, give the weights.
2. Improved consistent weighted sampling picks 64 runs of each text, one per class of runs
   (an empty class borrows from another); bands of four picks are the keys of buckets.
3. In every bucket, texts are compared with two chosen members of it; true links are kept.
4. Where a bucket still holds texts of several linked groups, sketches of the picks are
   compared in blocks across the groups, then the texts with like sketches.  Each block returns
   the links that join its groups, fewer than it has texts.
5. Linked texts, and exact copies, are one class, named by its smallest document id.

Texts without words are near to nothing, and each is a class of its own.  Rows without an
id take part; a class of only such rows has a null name.  An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.link_groups import linked_groups
from storeledger.llm.words import SPACED, Words, mix, slices, windows, words_of
from storeledger.session import shared_dir

SHINGLE = 5
SIMILARITY = 0.8
PICKS, BAND = 64, 4
#: Members of a bucket whose sketches are compared in one task with as many others.
BLOCK = 1024
#: Words share so many counters of document frequency.
COUNTERS = 1 << 18
_ODD = np.uint64(0xD6E8FEB86659FD93)


def word_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """A weight from 1 (in every document) to 2 (in one) for each word counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(COUNTERS, np.int64), 0
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column(0), SPACED)
                place = words.row * COUNTERS + (words.key & np.uint64(COUNTERS - 1)).astype(np.int64)
                total += np.bincount(np.unique(place) % COUNTERS, minlength=COUNTERS)
                texts += part.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1), pa.int32()), pa.array(np.append(total[used], texts), pa.int64())],
            names=["counter", "docs"],
        )

    counted = docs.select(docs[text].alias("text")).mapInArrow(count, "counter int, docs long")
    table = counted.groupBy("counter").agg(F.sum("docs").alias("docs")).toArrow()
    counter, found = table.column("counter").to_numpy(), table.column("docs").to_numpy()
    docs_with = np.zeros(COUNTERS)
    docs_with[counter[counter >= 0]] = found[counter >= 0]
    rarity = np.log((found[counter < 0].sum() + 1) / (docs_with + 1))
    return (1 + np.maximum(0, rarity) / max(1.0, rarity.max())).astype(np.float32)


def _shingles(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, key, times, weight of one) of the different runs in each text."""
    words: Words = words_of(texts, SPACED)
    first, keys = windows(words, SHINGLE)
    made = np.diff(first)
    row = np.repeat(np.arange(len(made)), made)
    sums = np.concatenate([[0], np.cumsum(weights[(words.key & np.uint64(COUNTERS - 1)).astype(np.int64)], dtype=float)])
    start = np.repeat(words.first[:-1] - first[:-1], made) + np.arange(len(keys))
    end = np.minimum(start + SHINGLE, np.repeat(words.first[1:], made))
    _, at, times = np.unique(mix(keys + row.astype(np.uint64) * _ODD), return_index=True, return_counts=True)
    # Differences of running sums vary in the last digits; equal runs must weigh the same.
    mean = np.round((sums[end[at]] - sums[start[at]]) / (end[at] - start[at]), 4)
    return row[at], keys[at], times, mean


def _uniform(bits: np.ndarray, high: bool) -> np.ndarray:
    part = (bits >> np.uint64(32)) if high else (bits & np.uint64(0xFFFFFFFF))
    return (part.astype(np.float64) + 0.5) / 2**32


def _picks(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Picks by text (0 where a text has no words), whether it has words, and its weight."""
    row, key, times, weight = _shingles(texts, weights)
    one, two, three = mix(key + _ODD), mix(key ^ _ODD), mix(key + _ODD + _ODD)
    r = -np.log(_uniform(one, True) * _uniform(one, False))
    c = -np.log(_uniform(two, True) * _uniform(two, False))
    shift = _uniform(three, True)
    step = np.floor(np.log(times * weight) / r + shift)
    rank = np.log(c) - r * (step - shift) - r
    place = row * PICKS + (three & np.uint64(PICKS - 1)).astype(np.int64)
    best = np.full(len(texts) * PICKS, np.inf)
    np.minimum.at(best, place, rank)
    won = rank == best[place]
    picks = np.zeros(len(texts) * PICKS, np.uint64)
    picks[place[won]] = mix(key[won] + step[won].astype(np.int64).astype(np.uint64) * _ODD) | np.uint64(1)
    picks = picks.reshape(-1, PICKS)
    known, filled = picks > 0, picks.copy()
    wordless = ~known.any(axis=1)
    turn = 0
    while (missing := (filled == 0) & ~wordless[:, None]).any():
        turn += 1
        source = (mix(np.arange(PICKS, dtype=np.uint64) * _ODD + np.uint64(turn)) % np.uint64(PICKS)).astype(np.int64)
        filled = np.where(missing, picks[:, source], filled)
    return filled, ~wordless, np.bincount(row, times * weight, minlength=len(texts))


def bucket_keys(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``node``, its bucket keys, its sketch (a byte of each pick) and its weight; for texts with words."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                picks, worded, weight = _picks(part.column(1), weights)
                bands = picks[worded].reshape(-1, PICKS // BAND, BAND)
                key = np.broadcast_to(np.arange(PICKS // BAND, dtype=np.uint64), bands.shape[:2])
                for place in range(BAND):
                    key = mix(key * _ODD + bands[:, :, place])
                ends = np.arange(len(key) + 1, dtype=np.int32) * (PICKS // BAND)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(key.ravel().view(np.int64)))
                bytes_ = (picks[worded] >> np.uint64(8)).astype(np.uint8)
                sketch = pa.array([row.tobytes() for row in bytes_], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).filter(pa.array(worded)), lists, sketch, pa.array(weight[worded])],
                    ["node", "buckets", "sketch", "weight"],
                )

    return docs.select("node", "text").mapInArrow(keys, "node long, buckets array<long>, sketch binary, weight double")


def _alike_across(cell: pa.Table, group: np.ndarray, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each text its later ones in the cell that may be similar and are not in its group.

    ``group`` may change while the pairs are taken.
    """
    weight = cell.column("weight").to_numpy()
    sketch = np.frombuffer(b"".join(cell.column("sketch").to_pylist()), np.uint8).reshape(-1, PICKS)
    # Three deviations below the picks that texts of the least similarity share.
    least = PICKS * similarity - 3 * np.sqrt(PICKS * similarity * (1 - similarity))
    for at in range(0, len(group), 32):
        part = slice(at, at + 32)
        alike = (sketch[part, None, :] == sketch[None, :, :]).sum(axis=2) >= least
        # The lighter text is all that two can share.
        alike &= np.minimum(weight[part, None], weight) >= similarity * np.maximum(weight[part, None], weight) - 1e-6
        for i, row in enumerate(alike, at):
            row[: i + 1] = False
            others = np.flatnonzero(row & (group != group[i]))
            if len(others):
                yield i, others


def _meeting(cell: pa.Table, similarity: float) -> pa.Table:
    """The rows of a cell that may be similar to one of another group, if this is the first bucket they share."""
    buckets = np.stack(cell.column("buckets").to_numpy())
    here = cell.column("bucket")[0].as_py()
    found = np.zeros(len(buckets), bool)
    for i, others in _alike_across(cell, cell.column("root").to_numpy(), similarity):
        same = buckets[others] == buckets[i]
        others = others[buckets[i][same.argmax(axis=1)] == here]
        found[others] = True
        found[i] |= len(others) > 0
    return cell.select(_CELL).filter(pa.array(found))


def _joining(cell: pa.Table, weights: np.ndarray, similarity: float) -> pa.Table:
    """Links between near copies of a cell, as many as it takes to join their groups."""
    node, group = (cell.column(name).to_numpy() for name in ("node", "root"))
    group, texts = group.copy(), cell.column("text").combine_chunks()
    row, key, times, weight = _shingles(texts, weights)
    order = np.argsort(row, kind="stable")
    row, times, weight = row[order], times[order], weight[order]
    shingle = np.unique(key[order], return_inverse=True)[1]
    first = np.searchsorted(row, np.arange(len(node) + 1))
    total, own, links = np.bincount(row, times * weight, minlength=len(node)), np.zeros(len(row) + 1, np.int64), []
    for i, others in _alike_across(cell, group, similarity):
        mine = slice(first[i], first[i + 1])
        own[shingle[mine]] = times[mine]
        sizes = first[others + 1] - first[others]
        ends = np.cumsum(sizes)
        place = np.arange(ends[-1]) + np.repeat(first[others] - ends + sizes, sizes)
        less = np.minimum(own[shingle[place]], times[place]) * weight[place]
        shared = np.bincount(np.repeat(np.arange(len(others)), sizes), less, minlength=len(others))
        own[shingle[mine]] = 0
        for other in others[shared >= similarity * (total[i] + total[others] - shared) - 1e-9]:
            if group[other] != group[i]:
                links.append((node[i], node[other]))
                group[group == group[other]] = group[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


#: What the comparison of whole texts needs of a row.
_CELL = ["bucket", "low", "high", "node", "root", "sketch", "weight"]


def _links_across(
    docs: DataFrame, shared: DataFrame, keys: DataFrame, links: DataFrame, weights: np.ndarray, similarity: float
) -> DataFrame:
    """Links between texts that share a bucket but no group of linked texts.

    Sketches say which texts of a bucket may have a near copy in another group; only their
    texts are fetched and compared.  A block of a bucket gives fewer links than it has texts.
    """
    groups = linked_groups(links, "a", "b")
    placed = shared.join(groups, "node", "left").select("bucket", "size", "node", F.coalesce("root", "node").alias("root"))
    several = placed.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y")
    blocks = F.ceil(F.col("size") / BLOCK)
    cells = (
        placed.join(several.select("bucket"), "bucket")
        .join(keys, "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .select(*_CELL, "buckets")
    )
    cell = ["bucket", "low", "high"]
    kinds = "bucket long, low long, high long, node long, root long, sketch binary, weight double"
    meeting = cells.groupBy(*cell).applyInArrow(lambda rows: _meeting(rows, similarity), kinds).checkpoint()
    texts = docs.select("node", "text").join(meeting.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    return (
        meeting.join(texts, "node")
        .groupBy(*cell)
        .applyInArrow(lambda rows: _joining(rows, weights, similarity), "a long, b long")
    )


def _similar(pairs: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """Those of the pairs (a, b, text_a, text_b) that are near copies."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half in slices(batch, "text_a", 2 << 20):
                for part in slices(half, "text_b", 2 << 20):
                    row, key, times, weight = (
                        np.concatenate(x)
                        for x in zip(*(_shingles(part.column(side), weights) for side in (2, 3)), strict=True)
                    )
                    order = np.argsort(mix(key + row.astype(np.uint64) * _ODD))
                    row, key, times, weight = row[order], key[order], times[order], weight[order]
                    total = np.bincount(row, times * weight, minlength=part.num_rows)
                    both = np.flatnonzero((key[1:] == key[:-1]) & (row[1:] == row[:-1]))
                    less = np.minimum(times[both], times[both + 1]) * weight[both]
                    shared = np.bincount(row[both], less, minlength=part.num_rows)
                    near = shared >= similarity * (total - shared) - 1e-9
                    yield part.select(["a", "b"]).filter(pa.array(near & (total > 0)))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_copy_links(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Checked links between different texts; ``docs`` has node, a hash of the text, and text."""
    shared_dir(docs.sparkSession)
    weights = word_weights(docs)
    # Exact copies have the same keys and meet here, before the keys are spread out.
    found = bucket_keys(docs, weights)
    keys = found.groupBy("node").agg(*(F.any_value(c).alias(c) for c in found.columns[1:])).checkpoint()
    buckets = keys.select("node", F.explode("buckets").alias("bucket"))
    # Two members stand for a bucket.  One shares the most buckets with others: the text that
    # the copies in a group were made from, which is nearer to each than they are to each other.
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = buckets.join(sizes, "bucket").checkpoint()
    company = shared.groupBy("node").agg(F.sum("size").alias("company"))
    at = F.xxhash64("node")
    hubs = (
        shared.join(company, "node")
        .groupBy("bucket")
        .agg(
            F.max(F.struct("company", at.alias("at"), "node")).alias("central"),
            F.min(F.struct(at.alias("at"), "node")).alias("low"),
        )
        .select("bucket", F.explode(F.array_distinct(F.array("central.node", "low.node"))).alias("hub"))
    )
    pairs = (
        shared.join(hubs, "bucket")
        .where("node <> hub")
        .select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b"))
        .distinct()
        .checkpoint()
    )
    links = _checked(docs, pairs, weights, similarity)
    return links.unionByName(_links_across(docs, shared, keys, links, weights, similarity).checkpoint())


def _checked(docs: DataFrame, pairs: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) whose texts are near copies."""
    members = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = docs.select("node", "text").join(members, "node", "left_semi").dropDuplicates(["node"]).checkpoint()
    of_a, of_b = (texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in ("a", "b"))
    return _similar(pairs.join(of_a, "a").join(of_b, "b"), weights, similarity).checkpoint()


_WORDED = r"[^\x20\x09-\x0D]"


def near_copy_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``class_id``, ``class_size``, ``node`` and ``head``.

    ``node`` is a hash of the text; ``head`` marks the document that stands for its class.
    """
    rows = docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("node"), docs[text].alias("text"))
    has_words = F.coalesce(F.col("text").rlike(_WORDED), F.lit(False))
    worded = rows.where(has_words)
    groups = linked_groups(near_copy_links(worded), "a", "b")
    rooted = worded.select("key", "node").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rooted = rooted.checkpoint()
    several = (
        rooted.groupBy("root")
        .agg(F.min("key").alias("class_id"), F.min(F.struct("key", "node")).alias("first"), F.count("*").alias("size"))
        .where("size > 1")
    )
    alone = F.col("size").isNull()
    found = rooted.join(several, "root", "left").select(
        "key",
        F.when(alone, F.col("key")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("size", F.lit(1)).alias("class_size"),
        "node",
        (alone | F.struct("key", "node").eqNullSafe(F.col("first"))).alias("head"),
    )
    wordless = rows.where(~has_words).select(
        "key", F.col("key").alias("class_id"), F.lit(1).cast("long").alias("class_size"), "node", F.lit(True).alias("head")
    )
    return found.unionByName(wordless).withColumnRenamed("key", key)


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class; of rows that repeat id and text, one."""
    heads = near_copy_classes(docs, key, text).where("head").select(F.xxhash64(key, "node").alias("_mark")).distinct()
    marked = docs.withColumn("_mark", F.xxhash64(docs[key], F.xxhash64(docs[text])))
    again = Window.partitionBy("_mark").orderBy("_mark")
    kept = marked.join(heads, "_mark", "left_semi").withColumn("_again", F.row_number().over(again))
    return kept.where("_again = 1").select(*docs.columns)
