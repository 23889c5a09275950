"""Passages of test items inside training documents: found, reported and cut out.

A test item's windows are its runs of ten words (all its words, if it has fewer).  Each
slice of documents gets an FM-index, in which all windows are searched; overlapping
occurrences merge into spans to remove.  A word that no item has cannot lie in an
occurrence, so the index keeps only stretches of item words as long as the shortest window.

Null and empty documents have no words and no spans.  Items without words find nothing;
items of one id count once; an item without an id marks words but is not listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.word_index import WordIndex
from storeledger.llm.words import ALPHANUMERIC, slices, words_of

WINDOW = 10
#: Test items travel to every worker, so their text may have so many bytes in all.
LARGEST_ITEMS = 64 << 20

FACTS = "n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>"


@dataclass
class Phrases:
    """All different windows of the test items, as ids of their words."""

    vocabulary: np.ndarray
    windows: np.ndarray
    sizes: np.ndarray
    items: list[list[str]]


def item_phrases(items: DataFrame, key: str = "item_id", text: str = "text", window: int = WINDOW) -> Phrases:
    """Read the test items and cut them into windows."""
    rows = items.select(items[key].cast("string").alias("key"), items[text].alias("text")).where("text IS NOT NULL")
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > LARGEST_ITEMS:
        raise ValueError(f"the test items have {size} bytes of text; search at most {LARGEST_ITEMS} at a time")
    table = rows.toArrow().combine_chunks()
    if not table.num_rows:
        return Phrases(np.empty(0, np.uint64), np.zeros((0, window), np.int64), np.empty(0, np.int64), [])
    words = words_of(table.column("text").combine_chunks(), ALPHANUMERIC)
    vocabulary, ids = np.unique(words.key, return_inverse=True)
    owners: dict[tuple[int, ...], set[str]] = {}
    for name, first, last in zip(table.column("key").to_pylist(), words.first, words.first[1:], strict=False):
        for at in range(first, max(first + 1, last - window + 1) if last > first else first):
            owners.setdefault(tuple(ids[at : min(last, at + window)] + 1), set()).add(name)
    found = np.zeros((len(owners), window), np.int64)
    for place, phrase in enumerate(owners):
        found[place, window - len(phrase) :] = phrase
    names = [sorted(x for x in owner if x is not None) for owner in owners.values()]
    return Phrases(vocabulary, found, (found > 0).sum(axis=1), names)


def _occurrences(ids: np.ndarray, row: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, word) for each place where a phrase begins; ids are 0 for other words."""
    if not len(ids) or not len(phrases.sizes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    breaks = np.flatnonzero(np.concatenate([[True], (ids[1:] == 0) | (ids[:-1] == 0) | (row[1:] != row[:-1])]))
    long = np.diff(np.append(breaks, len(ids)))
    take = (ids[breaks] > 0) & (long >= phrases.sizes.min())
    breaks, long = breaks[take], long[take]
    if not len(breaks):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # The stretches one after another, each followed by a separator.
    ends = np.cumsum(long + 1)
    origin = np.arange(ends[-1]) + np.repeat(breaks - ends + long + 1, long + 1)
    text = ids[np.minimum(origin, len(ids) - 1)]
    text[ends - 1] = 0
    phrase, position = WordIndex(text, len(phrases.vocabulary)).search(phrases.windows, phrases.sizes)
    return phrase, origin[position]


@dataclass
class _Found:
    """Per text: words, words in an occurrence, items found; and the merged spans of all."""

    n_words: np.ndarray
    n_hit: np.ndarray
    items: list[list[str]]
    span_row: np.ndarray
    span_start: np.ndarray
    span_end: np.ndarray


def _find(texts: pa.Array, phrases: Phrases) -> _Found:
    words = words_of(texts, ALPHANUMERIC)
    row, place = words.row, np.searchsorted(phrases.vocabulary, words.key)
    known = place < len(phrases.vocabulary)
    known[known] = phrases.vocabulary[place[known]] == words.key[known]
    phrase, at = _occurrences(np.where(known, place + 1, 0), row, phrases)
    depth = np.zeros(len(row) + 1, np.int64)
    np.add.at(depth, at, 1)
    np.add.at(depth, at + phrases.sizes[phrase], -1)
    hit = np.flatnonzero(np.cumsum(depth)[:-1])
    items: list[set[str]] = [set() for _ in range(len(texts))]
    for pair in np.unique(row[at] * len(phrases.sizes) + phrase):
        items[pair // len(phrases.sizes)].update(phrases.items[pair % len(phrases.sizes)])
    opens = np.flatnonzero(np.diff(hit, prepend=-2) > 1)
    opens = np.union1d(opens, np.flatnonzero(np.diff(row[hit], prepend=-1)))
    closes = np.append(opens[1:], len(hit)) - 1 if len(opens) else opens
    of = row[hit[opens]]
    return _Found(
        words.counts,
        np.bincount(row[hit], minlength=len(texts)),
        [sorted(x) for x in items],
        of,
        words.start[hit[opens]] - words.offsets[of],
        words.end[hit[closes]] - words.offsets[of],
    )


def phrase_leaks(docs: DataFrame, phrases: Phrases, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its words, how many lie in an occurrence, items and spans.

    Spans are byte ranges of the UTF-8 text, in order, none touching another.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = _find(part.column(1), phrases)
                ends = pa.array(np.searchsorted(found.span_row, np.arange(part.num_rows + 1)), pa.int32())
                spans = pa.StructArray.from_arrays(
                    [pa.array(found.span_start, pa.int32()), pa.array(found.span_end, pa.int32())], ["start", "end"]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(found.n_words, pa.int64()),
                        pa.array(found.n_hit, pa.int64()),
                        pa.array(found.items, pa.list_(pa.string())),
                        pa.ListArray.from_arrays(ends, spans),
                    ],
                    names=["key", "n_words", "n_hit", "items", "spans"],
                )

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(find, f"key {dict(rows.dtypes)['key']}, {FACTS}").withColumnRenamed("key", key)


def without_leaks(docs: DataFrame, phrases: Phrases, text: str = "text") -> DataFrame:
    """The documents with every occurrence cut out of their texts.

    A document of which no word is left goes; all else stays as it is.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                place = part.schema.get_field_index(text)
                found = _find(part.column(place), phrases)
                touched = np.unique(found.span_row)
                if len(touched):
                    texts = part.column(place).to_pylist()
                    for of in touched:
                        mine = found.span_row == of
                        edges = [0, *np.stack([found.span_start[mine], found.span_end[mine]], axis=1).ravel(), None]
                        whole = texts[of].encode()
                        texts[of] = b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
                    gone = (found.n_hit > 0) & (found.n_hit == found.n_words)
                    part = part.set_column(place, part.schema.field(place), pa.array(texts, part.column(place).type))
                    part = part.filter(pa.array(~gone))
                yield part

    return docs.mapInArrow(cut, docs.schema)
