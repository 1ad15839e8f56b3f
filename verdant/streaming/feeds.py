"""Stream jobs over feed deliveries: ingest, quarantine, monitoring, dedup, merge.

Each job reads deliveries with a declared schema, processes micro-batches in
``foreachBatch`` and writes one folder per micro-batch and output table, so a
replayed micro-batch replaces its own output.  The job's folder holds the
stream checkpoint beside the tables it writes, tying each output to one
checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.operators.ingest import classify_lines, rejected_lines, valid_records
from verdant.schema import FEED_LINE_SCHEMA, RECORD_SCHEMA
from verdant.session import fresh_dir
from verdant.streaming.runner import line_stream, merge_streams, read_output, run_until_caught_up, write_batch

RECORD_KEYS = ("line_id", "feed_id", "drain_no")

RECORDS_SCHEMA = T.StructType(
    [FEED_LINE_SCHEMA["line_id"], FEED_LINE_SCHEMA["feed_id"], FEED_LINE_SCHEMA["drain_no"], *RECORD_SCHEMA.fields]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        FEED_LINE_SCHEMA["line_id"],
        FEED_LINE_SCHEMA["feed_id"],
        FEED_LINE_SCHEMA["drain_no"],
        T.StructField("value", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("n_fields", T.IntegerType(), True),
    ]
)
OUTCOME_COUNTS_SCHEMA = T.StructType(
    [
        FEED_LINE_SCHEMA["drain_no"],
        T.StructField("outcome", T.StringType(), True),
        T.StructField("deliveries", T.LongType(), True),
    ]
)


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored deliveries of a data folder, read as a stream.

    The table may be one file or a folder of part files.  The file source takes
    a single file only through a pattern, so the name is written as one.
    """
    return line_stream(spark, f"{data_dir.rstrip('/')}/feed_lines.parque[t]")


def ingest_stream(stream: DataFrame, out_dir: str) -> None:
    """Validate a delivery stream: records to ``records``, rejects to ``quarantine``.

    Each micro-batch is classified once and kept in memory for its two
    writes, then released.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(valid_records(classified, RECORD_KEYS), out_dir, "records", batch_id, ["drain_no"])
            write_batch(rejected_lines(classified, RECORD_KEYS), out_dir, "quarantine", batch_id, ["drain_no"])
            counts = classified.groupBy("drain_no", "outcome").agg(F.count(F.lit(1)).alias("deliveries"))
            write_batch(counts, out_dir, "outcomes", batch_id, ["drain_no"])
        finally:
            classified.unpersist()

    run_until_caught_up(stream, f"{out_dir}/_checkpoint", handle, None)


def ingest_feed_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid typed records of every kept delivery, through a checkpointed stream."""
    out_dir = out_dir or fresh_dir(spark, "ingest")
    ingest_stream(feed_stream(spark, data_dir), out_dir)
    return read_output(spark, out_dir, "records", RECORDS_SCHEMA).drop("batch_id")


def quarantine_feed_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected deliveries with their reason, from the stream's quarantine table."""
    out_dir = out_dir or fresh_dir(spark, "ingest")
    ingest_stream(feed_stream(spark, data_dir), out_dir)
    return read_output(spark, out_dir, "quarantine", QUARANTINE_SCHEMA).drop("batch_id")


def stream_rejects_by_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliveries per (drain, outcome), summed over the micro-batches that carried them."""
    out_dir = out_dir or fresh_dir(spark, "ingest")
    ingest_stream(feed_stream(spark, data_dir), out_dir)
    counts = read_output(spark, out_dir, "outcomes", OUTCOME_COUNTS_SCHEMA)
    return counts.groupBy("drain_no", "outcome").agg(F.sum("deliveries").cast("long").alias("deliveries"))


# ---------------------------------------------------------------------------
# Merging per-feed streams.
# ---------------------------------------------------------------------------


def merge_feed_folders(spark: SparkSession, folders: Sequence[str], out_dir: str | None = None) -> DataFrame:
    """Read each feed's landing folder as its own stream source and merge them.

    The merged stream is appended, unchanged, to ``deliveries`` through a
    checkpoint, so a restart continues without loss or repeats.
    """
    out_dir = out_dir or fresh_dir(spark, "merge")
    merged = merge_streams([line_stream(spark, f) for f in folders])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, "deliveries", batch_id, ["drain_no"])

    run_until_caught_up(merged, f"{out_dir}/_checkpoint", handle, None)
    return read_output(spark, out_dir, "deliveries", FEED_LINE_SCHEMA).drop("batch_id")


# ---------------------------------------------------------------------------
# Deduplication of repeated and re-sent deliveries.
# ---------------------------------------------------------------------------

DEDUPED_SCHEMA = T.StructType(list(FEED_LINE_SCHEMA.fields) + [T.StructField("deliveries", T.LongType(), True)])


def dedupe_stream(stream: DataFrame, out_dir: str) -> None:
    """Keep the first-received delivery of each line_id, with its delivery count.

    A streaming aggregation keyed by line_id holds, per line, the earliest
    delivery and the running count in the checkpointed state store, so the
    state survives a restart.  Each micro-batch emits the lines it changed
    (update mode); the reader keeps the newest emission per line.
    """
    # The least delivery itself, so that the state holds each text once.
    order = ["received_at", "drain_no", "feed_id", "value"]
    first = F.min(F.struct(*order, *[c for c in FEED_LINE_SCHEMA.fieldNames() if c not in order]))
    agg = stream.groupBy("line_id").agg(first.alias("_first"), F.count(F.lit(1)).alias("deliveries"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[f"_first.{c}" for c in FEED_LINE_SCHEMA.fieldNames()], "deliveries")
        write_batch(rows, out_dir, "updates", batch_id, ["line_id"])

    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
    )
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"dedup stream failed: {q.exception()}")


def read_deduped(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest emitted state of each line: one row per line_id."""
    ups = read_output(spark, out_dir, "updates", DEDUPED_SCHEMA)
    latest = ups.groupBy("line_id").agg(F.max_by(F.struct(*[c for c in DEDUPED_SCHEMA.fieldNames()]), "batch_id").alias("_r"))
    return latest.select("_r.*")


def dedupe_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "dedupe")
    dedupe_stream(feed_stream(spark, data_dir), out_dir)
    return read_deduped(spark, out_dir)
