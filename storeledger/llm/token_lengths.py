"""How many tokens a corpus holds under every context limit, from one exact histogram.

Documents are encoded whole and counted by (group, encoded length).  Sums over all longer
lengths then answer, for any limit, how many documents exceed it and how many tokens are
left if each document is cut there, without touching the documents again.

Null and empty texts have length 0 and are counted.  Groups may be null.  An empty table
gives an empty histogram.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.session import shared_dir

#: How the rank files' vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space too long for the split pattern, whose stack grows with it.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

#: Lengths are summed in blocks of so many, so that no task holds all lengths of a group.
BLOCK = 1024


def default_rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoding_of(ranks: list[list[bytes]]) -> tiktoken.Encoding:
    """The encoding of a rank file's (token in base 64, rank) pairs."""
    merges = {base64.b64decode(token): int(rank) for token, rank in ranks}
    return tiktoken.Encoding("lengths", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def token_count(encoding: tiktoken.Encoding, text: str) -> int:
    """Encoded length of a whole text, white space of any length included.

    The split pattern makes one piece of all white space but the last character before a
    word, or of all at the end of the text.  Long pieces are cut out here by the same rule.
    """
    count = at = 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        count += len(encoding.encode_ordinary(text[at : space.start()]))
        count += len(encoding._encode_single_piece(text[space.start() : end]))
        at = end
    return count + len(encoding.encode_ordinary(text[at:]))


def length_histogram(docs: DataFrame, rank_file: str, text: str = "text", group: str = "source") -> DataFrame:
    """Documents per (group, n_tokens), over whole texts.

    The rank file is read once by the caller's process and travels with the tasks.
    """
    with open(rank_file, "rb") as lines:
        ranks = [line.split() for line in lines if line.strip()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoding_of(ranks)
        for batch in batches:
            seen: Counter = Counter()
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                seen[name, token_count(encoding, value.as_py() or "")] += 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([name for name, _ in seen], pa.string()),
                    pa.array([length for _, length in seen], pa.int64()),
                    pa.array(list(seen.values()), pa.int64()),
                ],
                names=["group", "n_tokens", "n_docs"],
            )

    rows = docs.select(docs[group].cast("string").alias("group"), docs[text].alias("text"))
    counted = rows.mapInArrow(count, "group string, n_tokens long, n_docs long")
    return counted.groupBy("group", "n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """For every length of the histogram, taken as a context limit, the group's totals.

    ``docs_over`` and ``tokens_over`` count longer documents, ``tokens_kept`` is what is
    left if those are cut at the limit, ``docs_share`` the share of documents that fit:
    the smallest length with a share of at least q is the q-quantile.
    """
    shared_dir(histogram.sparkSession)
    histogram = histogram.checkpoint()
    block = F.floor(F.col("n_tokens") / BLOCK)
    rows = histogram.withColumn("block", block).withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    sums = rows.groupBy("group", "block").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("sum"))
    later = Window.partitionBy("group").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("group")
    sums = sums.select(
        F.col("group").alias("of_group"),
        F.col("block").alias("of_block"),
        F.coalesce(F.sum("docs").over(later), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("sum").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("docs").over(whole).alias("group_docs"),
        F.sum("sum").over(whole).alias("group_tokens"),
    )
    longer = (
        Window.partitionBy("group", "block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    )

    def over(what: str, rest: str) -> Column:
        return F.coalesce(F.sum(what).over(longer), F.lit(0)) + F.col(rest)

    return (
        rows.join(sums, F.col("group").eqNullSafe(F.col("of_group")) & (F.col("block") == F.col("of_block")))
        .withColumn("docs_over", over("n_docs", "later_docs"))
        .withColumn("tokens_over", over("tokens", "later_tokens"))
        .select(
            "group",
            "n_tokens",
            "n_docs",
            "docs_over",
            "tokens_over",
            (F.col("group_tokens") - F.col("tokens_over") + F.col("docs_over") * F.col("n_tokens")).alias("tokens_kept"),
            "group_docs",
            "group_tokens",
            (1 - F.col("docs_over") / F.col("group_docs")).alias("docs_share"),
        )
    )
