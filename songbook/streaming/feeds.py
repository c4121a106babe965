"""Structured Streaming over the live feeds.

Sources are file streams over a landing folder (or a single feed file), read
in arrival order with the feed's declared schema.  A replayed delivery is an
identical row, so ``dropDuplicatesWithinWatermark(["seq"])`` counts it once
while its state expires with the watermark on ``loaded_at``.

Sinks are idempotent by micro-batch id: every row a batch writes carries
``batch_id``, and a batch re-run after a failure writes identical rows, so
readers keep one copy per (batch_id, key).  Nothing is ever deleted, and a
restart from the checkpoint neither loses nor double counts a batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.sources.catalog import _resolve, path_exists
from songbook.sources.schemas import FEED_SCHEMAS


def feed_stream(spark: SparkSession, folder: str, feed: str, max_files: int | None = None) -> DataFrame:
    """A stream of ``feed`` rows: from a landing folder ``folder/feed`` of files, or
    the single file ``folder/feed.parquet``."""
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    landing = f"{folder.rstrip('/')}/{feed}"
    path = _resolve(spark, folder, feed)
    if path == landing:
        return reader.parquet(landing)
    return reader.option("pathGlobFilter", f"{feed}.parquet").parquet(folder)


def once_per_seq(stream: DataFrame, delay: str = "1 day") -> DataFrame:
    """Replayed deliveries removed; dedup state expires ``delay`` behind arrival time."""
    return stream.withWatermark("loaded_at", delay).dropDuplicatesWithinWatermark(["seq"])


def append_batches(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer appending each batch's rows, tagged with its batch id."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)
    return write


def run_to_end(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
               mode: str = "update") -> None:
    """Process everything available now, then stop; a later run resumes from ``checkpoint``."""
    q = (df.writeStream.outputMode(mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows a batch sink wrote, one copy per batch (empty if nothing was written)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    return spark.read.parquet(path)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode sinks: each key's row from the highest batch id that wrote it."""
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def new_folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:8]}"
