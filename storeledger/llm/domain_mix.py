"""Document rates that bring the corpus's expected tokens per domain to target weights.

Domains are those of a labelled table.  A classifier fitted on it (normal densities of how
often marks and letters occur) says how far each document belongs to each domain.  Rates,
one per document and never negative, then minimise the squared distance between expected
and wanted domain tokens, each relative to the domain's size, by projected gradient steps
from a rate of 1.  Documents that most likely belong to a domain to be kept whole never fall
below a rate of 1; the others make room for them.  A step needs one sum per domain, and documents of equal membership share
their rate, so sums run over different memberships instead of documents.

Null and empty texts have no tokens and the memberships that the classifier gives a text
without marks.  Labelled rows without a domain do not take part; without any, all documents
are one domain.  Domains without a weight keep their size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.session import shared_dir

#: What the classifier counts in a lower-cased text: junk marks, then letters by language.
MARKS = ("!!", "|", "%%", "**", "##", "$$", "&&", "ß", "ä", "ñ", "ó", "é", "è", "th")
#: Memberships are multiples of this share.
GRAIN = 0.02
LEAST_SPREAD = 0.01
#: Steps end when every domain is this close to its target, relative to its size.
STEPS, CLOSE = 25, 0.005


def _marks(text: Column) -> Column:
    """Square root of each mark's bytes per byte of text: rates of unlike size, alike in spread."""

    def measured(pair: Column) -> Column:
        low, size = pair["low"], F.greatest(F.octet_length(pair["low"]), F.lit(1))
        left = [F.octet_length(F.replace(low, F.lit(mark), F.lit(""))) for mark in MARKS]
        return F.array(*[F.sqrt((F.octet_length(low) - rest) / size) for rest in left])

    return F.transform(F.array(F.struct(F.lower(text).alias("low"))), measured)[0]


@dataclass
class Mix:
    """Domains with their fitted densities, the residuals that each step took off, and whole domains."""

    domains: list[dict]
    residuals: list[list[float]]
    whole: list[int]

    def memberships(self, marks: Column) -> Column:
        """Posterior of each domain, rounded to the grain."""
        if len(self.domains) == 1:
            return F.array(F.lit(1.0))
        logs = []
        for row in self.domains:
            terms = [
                (marks[i] - row[f"mean_{i}"]) * (marks[i] - row[f"mean_{i}"]) * (-0.5 / row[f"spread_{i}"] ** 2)
                for i in range(len(MARKS))
            ]
            scale = log(row["share"]) - sum(log(row[f"spread_{i}"]) for i in range(len(MARKS)))
            logs.append(reduce(add, terms, F.lit(scale)))

        def shares(values: Column) -> Column:
            raised = F.transform(values, lambda x: F.exp(x - F.array_max(values)))
            whole = F.aggregate(raised, F.lit(0.0), add)
            return F.transform(raised, lambda x: F.round(x / whole / GRAIN) * GRAIN)

        return F.transform(F.array(F.array(*logs)), shares)[0]

    def rate(self, membership: Column) -> Column:
        """The rate after all steps: from 1, never below 0, or below 1 where a whole domain is likeliest."""
        least = F.lit(0.0)
        if self.whole:
            likeliest = F.array_max(F.array(*[membership[k] for k in self.whole])) >= F.array_max(membership)
            least = F.when(likeliest, 1.0).otherwise(0.0)

        def stepped(least: Column) -> Column:
            rate = F.lit(1.0)
            for residual in self.residuals:
                step = reduce(add, [membership[k] * value for k, value in enumerate(residual)])
                rate = F.greatest(least, rate - step)
            return rate

        return F.transform(F.array(least), stepped)[0]


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows without their text, with ``tokens`` and ``marks``.

    A table's own columns of these names, or of those that ``with_rates`` adds, go.
    """
    own = (text, "tokens", "marks", "membership", "rate")
    body = F.coalesce(docs[text], F.lit(""))
    return docs.select(
        *[docs[c] for c in docs.columns if c not in own],
        F.regexp_count(body, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"),
        _marks(body).alias("marks"),
    )


def _fitted(rows: DataFrame, labelled: DataFrame, key: str) -> list[dict]:
    known = labelled.where("domain IS NOT NULL").select(labelled[key].alias("of"), "domain").dropDuplicates(["of"])
    stats = [F.count("*").alias("share")]
    for i in range(len(MARKS)):
        stats += [F.avg(F.col("marks")[i]).alias(f"mean_{i}"), F.stddev_pop(F.col("marks")[i]).alias(f"spread_{i}")]
    found = rows.join(known, F.col(key) == F.col("of")).groupBy("domain").agg(*stats).orderBy("domain").collect()
    domains = [row.asDict() for row in found] or [{"domain": None}]
    for row in domains if found else []:
        row["share"] /= sum(x["share"] for x in found)
        row |= {f"spread_{i}": max(LEAST_SPREAD, row[f"spread_{i}"]) for i in range(len(MARKS))}
    return domains


def _goals(domains: list[dict], sizes: list[float], weights: dict[str, float], whole: set[str]) -> list[float]:
    """Wanted tokens by domain: weighted shares of the smallest total that keeps ``whole`` ones."""
    names, total = [row["domain"] for row in domains], sum(sizes)
    for name, size in zip(names, sizes, strict=True):
        if name in whole and weights.get(name):
            total = max(total, size / weights[name])
    return [weights[name] * total if name in weights else size for name, size in zip(names, sizes, strict=True)]


def fit_mix(
    rows: DataFrame, labelled: DataFrame, weights: dict[str, float], whole: set[str], key: str = "doc_id"
) -> Mix:
    """Fit the classifier and the rates to ``measured`` rows.

    ``labelled`` has the key and ``domain``; ``weights`` has each domain's share of the wanted
    tokens.  The total grows as far as needed for the domains in ``whole`` not to shrink.
    """
    shared_dir(rows.sparkSession)
    domains = _fitted(rows, labelled, key)
    mix = Mix(domains, [], [k for k, row in enumerate(domains) if row["domain"] in whole])
    cells = rows.groupBy(mix.memberships(F.col("marks")).alias("membership")).agg(F.sum("tokens").alias("tokens"))
    cells = cells.checkpoint()
    sizes: list[float] = []
    for _ in range(STEPS):
        expected = F.col("tokens") * mix.rate(F.col("membership"))
        sums = [F.sum(expected * F.col("membership")[k]) for k in range(len(mix.domains))]
        now = [x or 0.0 for x in cells.agg(*sums).first()]
        sizes = sizes or now
        goals = _goals(mix.domains, sizes, weights, whole)
        residual = [(a - b) / size if size else 0.0 for a, b, size in zip(now, goals, sizes, strict=True)]
        if max(map(abs, residual)) <= CLOSE:
            break
        mix.residuals.append(residual)
    return mix


def with_rates(rows: DataFrame, mix: Mix) -> DataFrame:
    """``measured`` rows with ``membership`` (in the order of the mix's domains) and ``rate``."""
    placed = rows.withColumn("membership", mix.memberships(F.col("marks"))).drop("marks")
    return placed.withColumn("rate", mix.rate(F.col("membership")))


def mixed(docs: DataFrame, mix: Mix, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents as often as their rates say.

    A hash of key and text settles the fraction; rows that agree in both are numbered, so
    that each has a chance of its own.
    """
    same, number = F.xxhash64(docs[key], docs[text]), F.lit(1)
    if not docs.groupBy(same).count().where("count > 1").isEmpty():
        number = F.row_number().over(Window.partitionBy(same).orderBy(F.xxhash64(*[docs[c] for c in docs.columns])))
    membership = F.transform(F.array(_marks(F.coalesce(docs[text], F.lit("")))), mix.memberships)[0]
    chance = F.pmod(F.xxhash64(same, F.col("_number")), F.lit(1 << 20)) / (1 << 20)
    times = F.transform(F.array(membership), lambda x: F.floor(mix.rate(x) + chance).cast("int"))[0]
    copies = F.explode(F.array_repeat(F.lit(0), times))
    numbered = docs.withColumn("_number", number)
    return numbered.select(*[docs[c] for c in docs.columns], copies.alias("_copy")).drop("_copy")
