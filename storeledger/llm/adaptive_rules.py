"""Quality rules whose limits come from the corpus itself, per language and source.

Each text is measured once: length of its words, symbols, repeated lines and repeated
three-word windows.  Mergeable quantile sketches of the measures per (language, source)
give fences far outside the middle half of that group; documents beyond a fence go.  That
holds for groups of every size, so a small source of unusual texts is judged by its own kind;
in a group of fewer than four documents no single one stands out.  Fixed rules for texts that
are too short or mostly repetition come first.

A null text has no words.  Null languages and sources form groups of their own.  Measures
of texts without words take no part in the sketches.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.session import shared_dir

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: Fences lie this many widths of the middle half, and a margin, outside that half.
WIDTHS = 4.0
#: The measures with an upper and, if true, a lower fence, and their margins.
MEASURES = {"word_length": (1.5, True), "symbol_share": (0.1, False), "dup_line_share": (0.3, False)}


def _once(value: Column, then) -> Column:
    """``then(value)``, the value being computed a single time."""
    return F.transform(F.array(value), then)[0]


def _repeat_words(words: Column) -> Column:
    """How many words lie in three-word windows that the text has twice or more.

    Window hashes are cut to multiples of the number of words, which leaves room to add
    the position; after sorting, equal windows are neighbours and their words are compared.
    """
    count = F.size(words).cast("long")

    def hashed(first: Column, at: Column) -> Column:
        half = F.shiftright(F.xxhash64(first, F.get(words, at + 1), F.get(words, at + 2)), 1)
        return half - F.pmod(half, count) + at

    def same(one: Column, other: Column) -> Column:
        near = (F.abs(one - other) < count) & (one - F.pmod(one, count) == other - F.pmod(other, count))
        for ahead in range(3):
            a, b = (F.get(words, (F.pmod(x, count) + ahead).cast("int")) for x in (one, other))
            near = near & (a == b)
        return F.coalesce(near, F.lit(False))

    def covered(windows: Column) -> Column:
        twice = F.filter(
            windows, lambda x, at: same(x, F.get(windows, at - 1)) | same(x, F.get(windows, at + 1))
        )
        places = F.array_sort(F.transform(twice, lambda x: F.pmod(x, count)))
        start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end"))
        return F.aggregate(
            places,
            start,
            lambda done, at: F.struct(
                (done["total"] + at + 3 - F.greatest(at, done["end"])).alias("total"), (at + 3).alias("end")
            ),
            lambda done: done["total"],
        )

    windows = F.sort_array(F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), hashed))
    return _once(windows, covered)


#: Columns that these steps add, or need for a while; a table's own columns of these names go.
OWN_COLUMNS = frozenset(
    "lines words n_words word_chars n_symbols n_dup_lines n_repeat_words word_length symbol_share dup_line_share "
    "fences of_lang of_source base_failed kept".split()
)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows without their text, with its measures."""
    others = [c for c in docs.columns if c != text and c not in OWN_COLUMNS]
    body = F.coalesce(docs[text], F.lit(""))
    trimmed = F.btrim(body, F.lit(WHITE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    measured = docs.select(
        *[docs[c] for c in others],
        F.char_length(F.translate(body, WHITE, "")).cast("long").alias("word_chars"),
        (F.char_length(body) - F.char_length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _once(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("different"))).alias(
            "lines"
        ),
        _once(words, lambda x: F.struct(F.size(x).alias("all"), _repeat_words(x).alias("repeated"))).alias("words"),
    )
    n_words = F.col("words.all").cast("long")
    return measured.select(
        *others,
        n_words.alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.col("lines.all") - F.col("lines.different")).cast("long").alias("n_dup_lines"),
        F.col("words.repeated").alias("n_repeat_words"),
        F.when(n_words > 0, F.col("word_chars") / n_words).alias("word_length"),
        F.when(n_words > 0, F.col("n_symbols") / F.col("word_chars")).alias("symbol_share"),
        F.when(n_words > 0, (F.col("lines.all") - F.col("lines.different")) / F.col("lines.all")).alias("dup_line_share"),
    )


def _fences(sketches: DataFrame, names: list[str]) -> DataFrame:
    """Lower and upper fence of each measure from its sketch."""

    def at(measure: str, rank: float) -> Column:
        return F.kll_sketch_get_quantile_double(F.col(measure), F.lit(rank))

    found = []
    for measure, (margin, low) in MEASURES.items():
        width = at(measure, 0.75) - at(measure, 0.25)
        found.append((at(measure, 0.75) + WIDTHS * width + margin).alias(f"{measure}_high"))
        if low:
            found.append((at(measure, 0.25) - WIDTHS * width - margin).alias(f"{measure}_low"))
    return sketches.select(*names, F.struct(*found).alias("fences"))


def with_verdicts(measures: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """The measured rows with ``base_failed`` and ``kept``."""
    shared_dir(measures.sparkSession)
    measures = measures.checkpoint()
    usable = measures.where("n_words > 0")
    sketches = usable.groupBy(F.col(lang).alias("of_lang"), F.col(source).alias("of_source")).agg(
        *[F.kll_sketch_agg_double(F.col(m).cast("double")).alias(m) for m in MEASURES]
    )
    # One row a group: as many rows as there are pairs of language and source.
    limits = _fences(sketches, ["of_lang", "of_source"]).checkpoint()
    beyond = F.lit(False)
    for measure, (_, low) in MEASURES.items():
        beyond = beyond | (F.col(measure) > F.col(f"fences.{measure}_high"))
        if low:
            beyond = beyond | (F.col(measure) < F.col(f"fences.{measure}_low"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    same = F.col(lang).eqNullSafe(F.col("of_lang")) & F.col(source).eqNullSafe(F.col("of_source"))
    return (
        measures.join(limits, same, "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~F.coalesce(beyond, F.lit(False)))
        .drop("of_lang", "of_source")
    )
