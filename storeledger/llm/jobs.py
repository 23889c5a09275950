"""Ready-to-run jobs over a folder of tables: ``(spark, folder) -> DataFrame``.

Each reads its whole table and applies one operation of this package with production
settings.  The tables are ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm import phrase_leaks as leaks
from storeledger.llm import severity, token_lengths
from storeledger.llm.adaptive_rules import text_measures, with_verdicts
from storeledger.llm.byte_shards import byte_shards
from storeledger.llm.capture_archive import find_captures, write_archive
from storeledger.llm.domain_mix import Mix, fit_mix, measured, with_rates
from storeledger.llm.near_copies import near_copy_classes
from storeledger.llm.ngram_filter import score_texts
from storeledger.llm.page_text import main_texts
from storeledger.llm.secret_owners import with_secrets

SHARDS = 24
#: Shares of the wanted tokens by language and quality label.
MIX = {
    "de-1": 0.16, "en-1": 0.5, "es-1": 0.13, "fr-1": 0.16,
    "de-0": 0.01, "en-0": 0.02, "es-0": 0.01, "fr-0": 0.01,
}
#: What a document's record has besides its text.
RECORD_BYTES = 8


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def context_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens per source under every context limit."""
    histogram = token_lengths.length_histogram(_table(spark, folder, "documents"), token_lengths.default_rank_file())
    return token_lengths.context_totals(histogram)


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of abusive language in every document."""
    docs = _table(spark, folder, "documents")
    return severity.grade_severity(docs, severity.fit_severity(docs, _table(spark, folder, "labels")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    phrases = leaks.item_phrases(_table(spark, folder, "benchmark"))
    return leaks.phrase_leaks(_table(spark, folder, "documents"), phrases).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a place in it for every document, shards being of near-equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").withColumn("size", (F.octet_length(text) + RECORD_BYTES).cast("long"))
    return byte_shards(docs, SHARDS, "size", ("text", "doc_id")).select(
        "doc_id",
        "size",
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    return with_verdicts(text_measures(docs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lang",
        "source",
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without menus, notices and other furniture."""
    return main_texts(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a capture archive, then looked up there by its URL."""
    pages = _table(spark, folder, "pages")
    return find_captures(write_archive(pages), pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of exact and near copies that each document belongs to."""
    return near_copy_classes(_table(spark, folder, "documents")).select("doc_id", "class_id", "class_size")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(_table(spark, folder, "documents"), ~held_out).select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def language_quality_mix(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Mix]:
    """Measured documents, and the mix of languages and qualities fitted to them."""
    rows = measured(docs.select("doc_id", "lang", "text")).checkpoint()
    languages = rows.select("doc_id", "lang").dropDuplicates(["doc_id"])
    labelled = labels.join(languages, "doc_id").select("doc_id", F.concat_ws("-", "lang", "quality").alias("domain"))
    return rows, fit_mix(rows, labelled.where("lang IS NOT NULL AND quality IS NOT NULL"), MIX, {name for name in MIX if name.endswith("1")})


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is to be taken so that languages and qualities meet their targets."""
    rows, mix = language_quality_mix(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    domains = F.array(*[F.lit(row["domain"]) for row in mix.domains])
    return with_rates(rows, mix).select(
        "doc_id", "tokens", F.map_from_arrays(domains, "membership").alias("membership"), "rate"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document; a source owns one repository for each of its languages."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    found = with_secrets(docs, "source", "lang")

    def having(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda s: s[field].isin(*values))

    def counted(field: str, value: str) -> Column:
        return F.size(having(field, value)).cast("long").alias(f"n_{value}")

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(counted("kind", kind) for kind in ("assign", "access", "hex")),
        F.sha2(listed(having("kind", "assign", "access", "hex")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        *(counted("verdict", verdict) for verdict in ("live", "copied")),
    )
