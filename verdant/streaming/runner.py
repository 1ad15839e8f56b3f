"""Structured Streaming plumbing shared by the stream jobs.

A stream job reads deliveries with a declared schema, and a ``foreachBatch``
handler writes each micro-batch's results under ``<table>/batch_id=<N>`` with
overwrite.  A micro-batch that fails is delivered again with the same id, and
its folders are replaced, so together with the checkpoint each row lands
exactly once even across a restart.  Readers take the whole table folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from verdant.schema import FEED_LINE_SCHEMA

BatchHandler = Callable[[DataFrame, int], None]


def line_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType = FEED_LINE_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of delivered lines from Parquet files under ``path``.

    ``path`` is a folder or a pattern.  ``max_files_per_trigger`` bounds the
    size of a micro-batch for backpressure.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def merge_streams(streams: Sequence[DataFrame]) -> DataFrame:
    """One stream from many sources with the same columns (by name)."""
    if not streams:
        raise ValueError("at least one stream is needed")
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def run_until_caught_up(stream: DataFrame, checkpoint: str, handle: BatchHandler, name: str | None = None) -> None:
    """Process everything available now, batch by batch, then stop.

    Restarting with the same checkpoint continues after the last committed
    micro-batch; a micro-batch that did not commit is run again.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {name or ''} failed: {err}")


def write_batch(df: DataFrame, root: str, table: str, batch_id: int, cluster_by: Sequence[str] = ()) -> None:
    """Replace one micro-batch's rows of an output table.

    Rows are sorted within files by ``cluster_by`` (such as ``drain_no``) so
    Parquet statistics let readers skip files when filtering on it, without
    one folder per value.
    """
    out = df.sortWithinPartitions(*cluster_by) if cluster_by else df
    out.write.mode("overwrite").parquet(f"{root}/{table}/batch_id={int(batch_id)}")


def read_output(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """All micro-batches of an output table, with their ``batch_id``."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
    return spark.read.schema(full).parquet(f"{root}/{table}")
