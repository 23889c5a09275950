"""Running a report as a Structured Streaming query over arriving fact files.

A fact table is read as a file stream (new Parquet files in its folder, oldest first);
the dimensions and other facts stay static.  The report's own batch plan is reused with
the streamed table swapped in, so the streaming result is the batch report by
construction.

Reports that must never drop a late row run without a watermark, in *update* mode: the
state holds one row per output key (for example tax ID x day x branch), which grows
with the number of days and branches, not with the fact rows.  Each micro-batch appends
the keys it changed, with their full current values and the batch number, to a change
log; the current result is the latest row of each key.  A batch replayed after a restart
appends the same rows under the same number, and the checkpoint records consumed files,
so no file is read twice or skipped and nothing is ever overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.sources.schemas import SCHEMAS

BATCH = "lote"
#: A backlog is worked off in batches of so many files.
MOST_FILES = 1000


def read_fact_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int = MOST_FILES) -> DataFrame:
    """A business table as a file stream with its declared schema.

    ``<source>/<name>.parquet`` may be one file or a folder that receives new files.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    # Streams take a single file only by a pattern; this one matches no other name.
    return reader.parquet(f"{source.rstrip('/')}/{name}.parque[t]")


def run_changelog(aggregated: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Run an aggregating stream in update mode, appending each batch's changed keys to ``sink``.

    With ``available_now`` the query consumes every file present and stops; otherwise it
    keeps running and its handle is returned.
    """

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink)

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(append_batch)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def current_rows(spark: SparkSession, sink: str, keys: Sequence[str], like: DataFrame) -> DataFrame:
    """The latest row of each key in a change log (a replayed batch's copies are equal).

    ``like`` gives the columns and types of the result when nothing was written yet.
    """
    try:
        changes = spark.read.parquet(sink)
    except AnalysisException:
        return spark.createDataFrame([], like.schema)
    values = [c for c in like.columns if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("atual"))
    return latest.select(*keys, *[F.col(f"atual.{c}").alias(c) for c in values]).select(*like.columns)
