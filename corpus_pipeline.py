"""From raw documents to training shards: five stages, each a table written and read again.

Abusive documents go; one document of each class of near copies stays; passages of benchmark
items are cut out; documents repeat until languages and qualities have their target weights;
the result is dealt into shards of near-equal bytes.

    spark-submit corpus_pipeline.py <folder with documents, labels and benchmark> <output>
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.byte_shards import byte_shards
from storeledger.llm.domain_mix import mixed
from storeledger.llm.jobs import RECORD_BYTES, SHARDS, language_quality_mix
from storeledger.llm.near_copies import without_copies
from storeledger.llm.phrase_leaks import item_phrases, without_leaks
from storeledger.llm.severity import fit_severity, without_abuse
from storeledger.session import build_session, store_path


def drop_abusive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model does not call abusive."""
    return without_abuse(docs, fit_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of exact and near copies."""
    return without_copies(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that benchmark items have, too."""
    cut = without_leaks(docs, item_phrases(spark.read.parquet(f"{sf_dir}/benchmark.parquet")))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of languages and qualities ask for."""
    _, mix = language_quality_mix(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return mixed(docs, mix)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    sized = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES)
    return byte_shards(sized, SHARDS, "size", ("text", "doc_id"))


STAGES = [
    ("toxicity", drop_abusive),
    ("near_copies", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the tables between lie in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = store_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
