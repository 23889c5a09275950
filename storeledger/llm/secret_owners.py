"""Credentials in texts, and whether they look like somebody's own or like a copied example.

Three kinds are always reported: values assigned to a name such as ``password`` or ``token``,
access key ids, and long hexadecimal strings.  Other long strings with letters and digits are
mere candidates.  Every value found is counted over the whole corpus by the different
repositories and owners that have it:

* ``copied``: several owners have it, as with an example from a manual;
* ``live``: few owners have it, and its characters are as mixed as those of a random key;
* ``plain``: few owners have it, but it looks like a word, a counter or a placeholder.

Candidates are reported only if they are live.  Values are counted by a 64-bit hash and never
leave the task that found them.  A value that very many texts share is summed up before rows
move.

Null and empty texts have no findings; a null owner or repository is one of its own; repeated
rows are reported alike and do not change the counts; an empty table stays empty; other columns
are kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from math import log2

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeledger.llm.words import slices
from storeledger.session import shared_dir

#: Kinds of finding in the order in which findings of one place are listed.
KINDS = ("assign", "access", "hex", "owned")
#: A value that so many owners have is an example.
COPIED_OWNERS = 3
#: Bits per character from which a value looks random.
RANDOM_BITS = 3.0

_NAMES = r"password|passwd|secret|token|api_?key"
_ASSIGN = re.compile(rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_OTHER = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_LEAST_ASSIGNED, _LEAST_DIGITS = 12, 4
#: Texts without any of these have no findings; the search is much faster than the exact one.
_ANY = rf"(?i:{_NAMES})[\"']?\x20*[:=]|AKIA[A-Z0-9]{{14}}|[0-9a-f]{{16}}|[A-Za-z0-9+/_=-]{{20}}"
_SPANS = pa.list_(
    pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64()), ("mixed", pa.bool_())])
)


def _mixed(value: str) -> bool:
    """Whether the characters of a value are spread like those of a random key."""
    counts = Counter(value).values()
    return -sum(n / len(value) * log2(n / len(value)) for n in counts) >= RANDOM_BITS


def secret_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of everything that may be a credential, in order."""
    found = [
        (match.start(), 0, match.end(), match[2])
        for match in _ASSIGN.finditer(text)
        if len(match[2]) >= _LEAST_ASSIGNED
    ]
    for kind, pattern in ((1, _ACCESS), (2, _HEX)):
        found += [(match.start(), kind, match.end(), match[0]) for match in pattern.finditer(text)]
    found.sort()
    # Only candidates clear of the findings so far are new.
    certain, at, reached = len(found), 0, 0
    for match in _OTHER.finditer(text):
        while at < certain and found[at][0] < match.end():
            reached, at = max(reached, found[at][2]), at + 1
        letters = sum(c.isalpha() for c in match[0])
        digits = sum(c.isdigit() for c in match[0])
        if match.start() >= reached and letters and digits >= _LEAST_DIGITS:
            found.append((match.start(), 3, match.end(), match[0]))
    return sorted(found)


def _scanned(docs: DataFrame, text: str) -> DataFrame:
    """All columns but the text, and ``spans``."""
    others = [c for c in docs.columns if c != text]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                texts = part.column(len(others))
                likely = pc.fill_null(pc.match_substring_regex(texts, _ANY), False)
                spans: list[list[dict]] = [[] for _ in range(len(texts))]
                for i in pc.indices_nonzero(likely).to_pylist():
                    spans[i] = [
                        {
                            "start": start,
                            "kind": kind,
                            "end": end,
                            "value": int.from_bytes(blake2b(value.encode(), digest_size=8).digest(), "big", signed=True),
                            "mixed": _mixed(value),
                        }
                        for start, kind, end, value in secret_spans(texts[i].as_py())
                    ]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(spans, _SPANS)], names=[*others, "spans"])

    added = StructType.fromDDL("spans array<struct<start:long,kind:int,end:long,value:long,mixed:boolean>>")
    rows = docs.select(*(docs[c] for c in others), docs[text].cast("string").alias("_text"))
    return rows.mapInArrow(scan, StructType([*rows.drop("_text").schema.fields, *added.fields]))


def with_secrets(docs: DataFrame, owner: str, repository: str, text: str = "text") -> DataFrame:
    """Every row, without its text, with ``secrets``: kind, start, end, owners, repositories and verdict.

    ``start`` and ``end`` count characters, the end excluded.  A repository belongs to its
    owner: the same name under two owners is two repositories.
    """
    shared_dir(docs.sparkSession)
    # Rows are numbered after they were stored, so a lost executor does not renumber them.
    rows = _scanned(docs.drop("spans", "_row"), text).checkpoint().withColumn("_row", F.monotonically_increasing_id())
    spans = rows.select("_row", F.col(owner).alias("owner"), F.col(repository).alias("repository"), F.inline("spans"))
    ownership = (
        spans.select("value", "owner", "repository")
        .distinct()
        .groupBy("value", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("value")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    verdict = F.when(F.col("owners") >= COPIED_OWNERS, "copied").when(F.col("mixed"), "live").otherwise("plain")
    found = (
        spans.drop("owner", "repository")
        .join(ownership, "value")
        .withColumn("verdict", verdict)
        .where((F.col("kind") < KINDS.index("owned")) | (F.col("verdict") == "live"))
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", "verdict"))).alias("found"))
    )
    names = F.array(*(F.lit(kind) for kind in KINDS))
    listed = F.transform(
        F.coalesce("found", F.array()),
        lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), *(s[c].alias(c) for c in ("start", "end", "owners", "repositories", "verdict"))),
    )
    return rows.drop("spans").join(found, "_row", "left").withColumn("secrets", listed).drop("_row", "found")
