"""Severity of abusive language, by ordinal regression on sparse text features.

Grades are ordered: 0 clean, 1 abusive, 2 heavily abusive.  One weight vector serves all
thresholds (a cumulative-link model): P(grade > j) = sigmoid(w.x - threshold_j).  Features
say which hashed words and word beginnings a text holds; beginnings let inflected forms
share what was learned.  The labels only say whether a text is abusive, so the grades of
abusive texts come from the labelled texts themselves: the half with the larger share of
words typical of abusive texts is grade 2.

The model is fitted on a bounded sample of labelled rows; every text is scored whole.
Null and empty texts score as having no features.  A corpus without both kinds of label
gives a model that calls everything clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.words import ALPHANUMERIC, Words, mix, slices, words_of

#: Places for hashed features.
WIDTH = 1 << 18
#: Word beginnings of so many bytes are features too.
BEGINNINGS = (4, 5, 6)
#: Labelled rows that a fit reads at most.
FIT_ROWS = 20_000
#: A feature counts if abusive texts have it twice as often, by so many standard errors.
SURENESS = 3.4


@dataclass
class SeverityModel:
    """Shared weights by feature place, and the two ordered thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray


def _beginnings(words: Words, size: int) -> np.ndarray:
    """A key for the first ``size`` bytes of each word, 0 where a word is shorter."""
    key = np.zeros(len(words.start), dtype=np.uint64)
    long = words.end - words.start >= size
    at = words.start[long]
    packed = np.zeros(len(at), dtype=np.uint64)
    for ahead in range(size):
        byte = words.data[at + ahead].astype(np.uint64)
        byte += np.where((byte >= 65) & (byte <= 90), np.uint64(32), np.uint64(0))
        packed = (packed << np.uint64(8)) | byte
    key[long] = mix(packed + np.uint64(size << 56))
    return key


def features(texts: pa.Array, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row, place) pairs of the features in some texts, each pair once.

    ``used`` flags the places that matter, by default all but those of absent beginnings.
    """
    words = words_of(texts, ALPHANUMERIC)
    row, pairs = words.row, []
    for key in (words.key, *(_beginnings(words, size) for size in BEGINNINGS)):
        place = (key & np.uint64(WIDTH - 1)).astype(np.int64)
        taken = np.flatnonzero((key != 0) if used is None else used[place] & (key != 0))
        pairs.append(row[taken] * WIDTH + place[taken])
    found = np.unique(np.concatenate(pairs))
    return found // WIDTH, found % WIDTH


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(parts: list[tuple[np.ndarray, np.ndarray]], abusive: np.ndarray, steps: int = 1500) -> SeverityModel:
    """``parts`` has (row, place) pairs of features; most of them are only counted."""
    n = len(abusive)
    with_it = sum(np.bincount(place, minlength=WIDTH) for _, place in parts)
    in_abusive = sum(np.bincount(place[abusive[row]], minlength=WIDTH) for row, place in parts)
    in_clean = with_it - in_abusive
    lift = np.log((in_abusive + 0.5) / (abusive.sum() + 1)) - np.log((in_clean + 0.5) / ((~abusive).sum() + 1))
    # Only what surely speaks for abuse has weight: other traits of a text, its language
    # or length, must neither accuse nor excuse it.
    used = lift - SURENESS * np.sqrt(1 / (in_abusive + 0.5) + 1 / (in_clean + 0.5)) > 0.7
    places = np.flatnonzero(used)
    row = np.concatenate([row[used[place]] for row, place in parts])
    place = np.searchsorted(places, np.concatenate([place[used[place]] for _, place in parts]))
    typical = np.bincount(row, minlength=n) / np.maximum(1, np.bincount(row, minlength=n).max())
    grade = np.where(abusive, 1 + (typical > np.median(typical[abusive])), 0)
    weights, speed = np.zeros(len(places)), np.full(len(places), 1e-8)
    thresholds, threshold_speed = np.array([1.0, 3.0]), np.full(2, 1e-8)
    balance = np.where(abusive, (~abusive).sum() / max(1, abusive.sum()), 1.0) ** 0.75 / n
    for _ in range(steps):
        score = np.bincount(row, weights[place], minlength=n)
        wrong = [(_sigmoid(score - thresholds[j]) - (grade > j)) * balance for j in (0, 1)]
        gradient = np.bincount(place, (wrong[0] + wrong[1])[row], minlength=len(places)) + 1e-6 * weights
        speed += gradient**2
        weights = np.maximum(0, weights - 0.3 * gradient / np.sqrt(speed))
        down = np.array([-wrong[0].sum(), -wrong[1].sum()])
        threshold_speed += down**2
        thresholds = np.maximum(thresholds - 0.3 * down / np.sqrt(threshold_speed), [0.5, 0.5])
        thresholds[1] = max(thresholds[1], thresholds[0] + 0.1)
    spread = np.zeros(WIDTH, np.float32)
    spread[places] = weights
    return SeverityModel(spread, thresholds)


def fit_severity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", fit_rows: int = FIT_ROWS
) -> SeverityModel:
    """Fit on at most ``fit_rows`` labelled texts, chosen by a hash of their id.

    Texts become lists of feature places where they lie; only those reach the caller.
    Rows without a label, an id or a text do not take part.
    """
    marks = labels.where("toxic IS NOT NULL").groupBy(F.col(key).alias("id")).agg(F.max("toxic").alias("toxic"))
    chosen = marks.orderBy(F.xxhash64("id"), "id").limit(fit_rows)
    rows = docs.select(docs[key].alias("id"), docs[text].alias("text")).where("text IS NOT NULL")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, place = features(part.column(1))
                ends = np.searchsorted(row, np.arange(part.num_rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(place, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["toxic", "places"])

    # ``chosen`` has at most ``fit_rows`` rows of two numbers, so texts need not move for it.
    found = rows.join(F.broadcast(chosen), "id").select(F.col("toxic").cast("int").alias("toxic"), "text")
    table = found.mapInArrow(places, "toxic int, places array<int>").toArrow()
    if not table.num_rows:
        return SeverityModel(np.zeros(WIDTH, np.float32), np.array([1.0, 3.0]))
    parts, at = [], 0
    for lists in table.column("places").chunks:
        for few in (lists.slice(i, 500) for i in range(0, len(lists), 500)):
            sizes = few.value_lengths().to_numpy(zero_copy_only=False)
            parts.append((np.repeat(np.arange(at, at + len(few), dtype=np.int32), sizes), few.flatten().to_numpy()))
            at += len(few)
    return _fit(parts, table.column("toxic").to_numpy() > 0)


def grade_severity(docs: DataFrame, model: SeverityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: P(grade > 0), P(grade > 1), their sum and the likeliest side.

    ``severity`` is the expected grade, 0 to 2; ``abusive`` is true where grade 0 is the
    less likely side.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = model.weights, model.thresholds
        used = weights > 0
        for batch in batches:
            for part in slices(batch, "text"):
                row, place = features(part.column(1), used)
                total = np.bincount(row, weights[place], minlength=part.num_rows)
                over = [_sigmoid(total - threshold) for threshold in thresholds]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, (*over, over[0] + over[1], over[0] >= 0.5))],
                    names=["key", "p_abusive", "p_heavy", "severity", "abusive"],
                )

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = dict(rows.dtypes)["key"]
    return rows.mapInArrow(
        score, f"key {kind}, p_abusive double, p_heavy double, severity double, abusive boolean"
    ).withColumnRenamed("key", key)


def without_abuse(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """The documents that ``grade_severity`` would not call abusive, unchanged."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = model.weights > 0
        for batch in batches:
            for part in slices(batch, text):
                row, place = features(part.column(part.schema.get_field_index(text)), used)
                total = np.bincount(row, model.weights[place], minlength=part.num_rows)
                yield part.filter(pa.array(_sigmoid(total - model.thresholds[0]) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
