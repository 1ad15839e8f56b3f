"""Stream jobs that assign arriving records to clusters and judge each drain.

A drain (``drain_no``) is the reference unit of a micro-batch: every metric
"per batch" is computed per drain, on the rows of that drain alone.  A Spark
micro-batch may carry many drains, and the handler groups by ``drain_no``;
a drain is expected to arrive whole within one micro-batch, as the file
source delivers it.

Models are small values read from their tables.  The timed-swap job reads
the model tables again in every micro-batch, so a version trained while the
stream runs is used from the next micro-batch on, without a restart.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.operators import evaluation as ev
from verdant.operators.clustering import score_by_version, score_records
from verdant.operators.ingest import classify_lines, rejected_lines, valid_records
from verdant.plans.tables import given_models
from verdant.session import fresh_dir, read_table
from verdant.sources.models import Centers, Model, models_from_tables, trained_at_from_table
from verdant.streaming.feeds import RECORD_KEYS, dedupe_stream, feed_stream, read_deduped
from verdant.streaming.runner import read_output, run_until_caught_up, write_batch

# Drain n starts n minutes after this instant (the feeds' drain clock).
DRAIN_EPOCH = dt.datetime(2026, 3, 2, 0, 0, 0)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("drain_no", T.LongType(), True),
        T.StructField("species", T.StringType(), True),
        T.StructField("scaled", T.ArrayType(T.DoubleType(), True), True),
        T.StructField("cluster_id", T.IntegerType(), True),
        T.StructField("model_version", T.IntegerType(), True),
    ]
)

BATCH_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("drain_no", T.LongType(), True),
        T.StructField("rows", T.LongType(), True),
        T.StructField("clusters", T.IntegerType(), True),
        T.StructField("silhouette", T.DoubleType(), True),
        T.StructField("wait", T.BooleanType(), True),
        T.StructField("accuracy", T.DoubleType(), True),
        T.StructField("weighted_recall", T.DoubleType(), True),
        T.StructField("weighted_f1", T.DoubleType(), True),
        T.StructField("accuracy_index", T.DoubleType(), True),
        T.StructField("weighted_f1_index", T.DoubleType(), True),
    ]
)

SCORE_KEYS = ("line_id", "drain_no", "species")


def drain_start(drain_no: Column, epoch: dt.datetime = DRAIN_EPOCH) -> Column:
    """The instant a drain starts: the epoch plus drain_no minutes."""
    return F.lit(epoch).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), drain_no.cast("int"))


def drain_metrics(pred: DataFrame) -> DataFrame:
    """Per drain: rows, clusters, silhouette, wait and label agreement."""
    q = ev.group_quality(pred, ["drain_no"])
    return q.select(
        "drain_no",
        F.col("rows").cast("long").alias("rows"),
        "clusters",
        "silhouette",
        (F.col("clusters") < 2).alias("wait"),
        "accuracy",
        "weighted_recall",
        "weighted_f1",
        "accuracy_index",
        "weighted_f1_index",
    )


def _validate(batch: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Classify a micro-batch, quarantine its rejects and return its persisted valid records.

    The classified lines are persisted before any filter, so each line is parsed
    once instead of again in the condition.
    """
    classified = classify_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(rejected_lines(classified, RECORD_KEYS), out_dir, "quarantine", batch_id, ["drain_no"])
        valid = valid_records(classified, RECORD_KEYS).persist(StorageLevel.MEMORY_AND_DISK)
        valid.count()
    finally:
        classified.unpersist()
    return valid


def _write_drain_metrics(spark: SparkSession, out_dir: str, batch_id: int) -> None:
    """Write the metrics of every drain that has rows in this micro-batch.

    A drain can be spread over several micro-batches, so its metrics are
    computed from all predictions stored so far.
    """
    stored = read_output(spark, out_dir, "predictions", PREDICTION_SCHEMA).where(F.col("batch_id") <= batch_id)
    touched = stored.where(F.col("batch_id") == batch_id).select("drain_no").distinct()
    write_batch(drain_metrics(stored.join(touched, "drain_no", "left_semi")), out_dir, "metrics", batch_id, ["drain_no"])


def latest_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per drain: the metrics written by the last micro-batch that brought rows of it."""
    rows = read_output(spark, out_dir, "metrics", BATCH_METRICS_SCHEMA)
    last = rows.groupBy("drain_no").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["drain_no", "batch_id"], "left_semi").drop("batch_id")


def score_stream(stream: DataFrame, model: Model, out_dir: str, with_metrics: bool = False) -> None:
    """Score every valid record of a delivery stream with one fixed model."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = _validate(batch, out_dir, batch_id)
        try:
            pred = score_records(valid, model, SCORE_KEYS).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                write_batch(pred, out_dir, "predictions", batch_id, ["drain_no"])
                if with_metrics:
                    _write_drain_metrics(batch.sparkSession, out_dir, batch_id)
            finally:
                pred.unpersist()
        finally:
            valid.unpersist()

    run_until_caught_up(stream, f"{out_dir}/_checkpoint", handle, None)


def fixed_model_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None, with_metrics: bool = False):
    out_dir = out_dir or fresh_dir(spark, "score")
    model = given_models(spark, data_dir)[0]
    score_stream(feed_stream(spark, data_dir), model, out_dir, with_metrics)
    return out_dir


def stream_score_fixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid streamed record scored with the offline model (version 0)."""
    out = fixed_model_predictions(spark, data_dir)
    return read_output(spark, out, "predictions", PREDICTION_SCHEMA).drop("batch_id")


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drain quality under the offline model, written by the stream per micro-batch."""
    out = fixed_model_predictions(spark, data_dir, with_metrics=True)
    return latest_metrics(spark, out)


def cluster_drift(pred: DataFrame, centers: Centers, by: str = "drain_no") -> DataFrame:
    """Per (``by``, cluster): how far the rows assigned to a centre sit from it.

    ``drift`` is the Euclidean distance between the mean of the cluster's
    rows and its centre, and ``mean_sq_distance`` the mean squared distance
    of those rows to the centre.  A centre whose rows drift away is a reason
    to refit on evidence rather than on a fixed count of drains.  The k
    centres are a literal map inside the projection (no join), and the
    aggregation is keyed by (drain, cluster), so partial aggregation absorbs
    any hot drain before the shuffle.
    """
    dim = len(centers.vectors[0]) if centers.k else 0
    lookup = F.create_map(
        *[x for cid, v in zip(centers.ids, centers.vectors) for x in (F.lit(cid), F.array(*[F.lit(float(c)) for c in v]))]
    )
    centre = lookup[F.col("cluster_id")]
    xs = [F.col("scaled").getItem(i) for i in range(dim)]
    sq = sum(((x - centre.getItem(i)) * (x - centre.getItem(i)) for i, x in enumerate(xs)), F.lit(0.0))
    per = pred.where(F.col("cluster_id").isNotNull()).groupBy(by, "cluster_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("model_version").alias("model_version"),
        *[F.avg(x).alias(f"_m{i}") for i, x in enumerate(xs)],
        F.avg(sq).alias("mean_sq_distance"),
    )
    means = [F.col(f"_m{i}") for i in range(dim)]
    gap = sum(((m - centre.getItem(i)) * (m - centre.getItem(i)) for i, m in enumerate(means)), F.lit(0.0))
    return per.select(
        by,
        "model_version",
        F.col("cluster_id").cast("int").alias("cluster_id"),
        F.col("rows").cast("long").alias("rows"),
        F.array(*means).alias("mean"),
        F.sqrt(gap).alias("drift"),
        "mean_sq_distance",
    )


def cluster_drift_by_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drain and cluster of the offline model: the streamed rows' drift from their centre."""
    model = given_models(spark, data_dir)[0]
    return cluster_drift(_stream_predictions(spark, data_dir), model.centers)


def _stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fixed_model_predictions(spark, data_dir)
    return read_output(spark, out, "predictions", PREDICTION_SCHEMA)


def stream_contingency_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    ct = ev.contingency(_stream_predictions(spark, data_dir), "species", "cluster_id", ["drain_no"])
    return ct.select("drain_no", "cluster_id", "species", F.col("n").cast("long").alias("n"))


def stream_dominant_labels_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    ct = ev.contingency(_stream_predictions(spark, data_dir), "species", "cluster_id", ["drain_no"])
    dom = ev.dominant_labels(ct, "species", "cluster_id", ["drain_no"])
    return dom.select("drain_no", "cluster_id", "dominant_class", F.col("max_count").cast("long").alias("max_count"))


def stream_label_index_by_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per drain label frequency index, refitted for each drain."""
    from verdant.streaming.feeds import RECORDS_SCHEMA, ingest_stream

    out_dir = out_dir or fresh_dir(spark, "ingest")
    ingest_stream(feed_stream(spark, data_dir), out_dir)
    recs = read_output(spark, out_dir, "records", RECORDS_SCHEMA)
    counts = recs.groupBy("drain_no", "species").agg(F.count(F.lit(1)).alias("count"))
    idx = ev.label_index(counts, "species", "count", ["drain_no"])
    return idx.select("drain_no", "species", F.col("count").cast("long").alias("count"), "label_index")


# ---------------------------------------------------------------------------
# Timed model swap.
# ---------------------------------------------------------------------------


def version_for_drain(drain_no: Column, trained_at: Mapping[int, dt.datetime], epoch: dt.datetime = DRAIN_EPOCH) -> Column:
    """The newest version trained at or before the drain's start, else 0."""
    start = drain_start(drain_no, epoch)
    expr = F.lit(0)
    for v, t in sorted(trained_at.items(), key=lambda kv: (kv[1], kv[0])):
        if v == 0 or t is None:
            continue
        expr = F.when(start >= F.lit(t).cast("timestamp_ntz"), F.greatest(F.lit(v), expr)).otherwise(expr)
    return expr


def score_stream_swapping(stream: DataFrame, scalers_path: str, centers_path: str, out_dir: str) -> None:
    """Score with the newest model already trained when each drain starts.

    The model tables are read at the start of every micro-batch, so new
    versions are picked up while the stream runs.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        centers = spark.read.parquet(centers_path)
        models = models_from_tables(spark.read.parquet(scalers_path), centers)
        trained = trained_at_from_table(centers)
        valid = _validate(batch, out_dir, batch_id)
        try:
            version = version_for_drain(F.col("drain_no"), {v: t for v, t in trained.items() if v in models})
            pred = score_by_version(valid, models, version, SCORE_KEYS)
            write_batch(pred, out_dir, "predictions", batch_id, ["drain_no"])
        finally:
            valid.unpersist()

    run_until_caught_up(stream, f"{out_dir}/_checkpoint", handle, None)


def _swap_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = fresh_dir(spark, "swap")
    score_stream_swapping(
        feed_stream(spark, data_dir),
        f"{data_dir.rstrip('/')}/model_scalers.parquet",
        f"{data_dir.rstrip('/')}/model_centers.parquet",
        out_dir,
    )
    return read_output(spark, out_dir, "predictions", PREDICTION_SCHEMA)


def stream_score_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    return _swap_predictions(spark, data_dir).select("line_id", "drain_no", "model_version", "cluster_id")


def stream_metrics_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each version over all the streamed rows it scored."""
    pred = _swap_predictions(spark, data_dir)
    q = ev.group_quality(pred, ["model_version"], with_index=False)
    return q.select(
        "model_version", F.col("rows").cast("long").alias("rows"), "clusters", "silhouette", "accuracy", "weighted_f1"
    )


# ---------------------------------------------------------------------------
# Deduplicated scoring.
# ---------------------------------------------------------------------------


def stream_score_deduplicated(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the first-received delivery of each line once, with model version 0."""
    out_dir = out_dir or fresh_dir(spark, "dedupe")
    dedupe_stream(feed_stream(spark, data_dir), out_dir)
    first = read_deduped(spark, out_dir)
    valid = valid_records(classify_lines(first), RECORD_KEYS)
    model = given_models(spark, data_dir)[0]
    return score_records(valid, model, SCORE_KEYS, with_scaled=False, version_col=None)
