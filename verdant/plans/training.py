"""Batch jobs that fit k-means: reproducible and Spark ML fits, sweeps, training, holdout."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.vectors import nearest
from verdant.operators import evaluation as ev
from verdant.operators import features as fx
from verdant.operators.clustering import kmeans_hash, kmeans_parallel, scaled_exprs
from verdant.operators.window_fits import measure_windows
from verdant.plans.preparation import read_inferred, write_split
from verdant.plans.tables import given_models, usable_specimens
from verdant.schema import FEATURES, LABEL
from verdant.session import fresh_dir
from verdant.sources.models import Centers, Model, load_models, save_models

HASH_SEED = 1
ROUNDS = 20
K = 3
KMEANS_PARAMS = {"k": K, "seed": HASH_SEED, "max_iter": ROUNDS, "tol": 1e-4, "init": "k-means||", "distance": "euclidean"}

FIT_SCHEMA = "cluster_id int, center array<double>"


def scaled_specimens(spark: SparkSession, data_dir: str, version: int = 0, extra: tuple[str, ...] = ()) -> DataFrame:
    """Usable specimens with their vector scaled by a stored version's statistics."""
    model = given_models(spark, data_dir)[version]
    rows = usable_specimens(spark, data_dir, extra)
    return rows.select("specimen_id", *extra, F.array(*scaled_exprs(model.scaler)).alias("scaled"))


def centre_table(spark: SparkSession, centers: Centers) -> DataFrame:
    return spark.createDataFrame(
        [(int(i), [float(x) for x in v]) for i, v in zip(centers.ids, centers.vectors)], FIT_SCHEMA
    )


def sizes_and_costs(df: DataFrame, vec: str, centers: Centers) -> DataFrame:
    """Rows and summed squared distance per centre; every centre is listed."""
    dim = len(centers.vectors[0]) if centers.vectors else 0
    xs = [F.col(vec).getItem(i) for i in range(dim)]
    per = df.select(nearest(xs, centers.ids, centers.vectors).alias("_n")).groupBy(
        F.col("_n.cluster_id").alias("cluster_id")
    ).agg(F.count(F.lit(1)).alias("size"), F.sum("_n.distance").alias("cost"))
    # The centre list has k rows.
    return centre_table(df.sparkSession, centers).join(F.broadcast(per), "cluster_id", "left").select(
        "cluster_id",
        "center",
        F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.coalesce("cost", F.lit(0.0)).cast("double").alias("cost"),
    )


def assignment_silhouette(df: DataFrame, vec: str, centers: Centers, by: tuple[str, ...] = ()) -> DataFrame:
    dim = len(centers.vectors[0])
    xs = [F.col(vec).getItem(i) for i in range(dim)]
    scored = df.select(*by, vec, nearest(xs, centers.ids, centers.vectors).getField("cluster_id").alias("cluster_id"))
    return ev.silhouette(scored, [F.col(vec).getItem(i) for i in range(dim)], "cluster_id", list(by))


def kmeans_hash_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible k=3 fit on version-0-scaled specimens: centres, sizes, costs."""
    rows = scaled_specimens(spark, data_dir)
    fit = kmeans_hash(rows, "scaled", ["specimen_id"], (K,), HASH_SEED, ROUNDS, len(FEATURES))[K]
    return sizes_and_costs(rows, "scaled", fit.centers)


def kmeans_parallel_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark ML k-means (k-means|| seeding) on version-0-scaled specimens."""
    rows = scaled_specimens(spark, data_dir)
    centers = kmeans_parallel(rows, "scaled", K, HASH_SEED, ROUNDS, 1e-4)
    return sizes_and_costs(rows, "scaled", centers).select("cluster_id", "center", "size")


def k_sweep(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (2, 3, 4, 5, 6)) -> DataFrame:
    """Cost and silhouette of reproducible k-means for each k, sharing every pass."""
    rows = scaled_specimens(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    fits = kmeans_hash(rows, "scaled", ["specimen_id"], ks, HASH_SEED, ROUNDS, len(FEATURES))
    # All rows form one window, which is measured under the centres of each k.
    xs = [f"x{i}" for i in range(len(FEATURES))]
    vectors = rows.select(F.lit(0).cast("long").alias("drain_no"), *[F.col("scaled").getItem(i).alias(x) for i, x in enumerate(xs)])
    found = [k for k in ks if fits[k].centers.k]
    scores = measure_windows(vectors, xs, [(0, 0)] * len(found), [np.array(fits[k].centers.vectors) for k in found]) if found else []
    rows.unpersist()
    silhouettes = {k: score.silhouette for k, score in zip(found, scores, strict=True)}
    return spark.createDataFrame(
        [(int(k), int(fits[k].centers.k), float(fits[k].cost), silhouettes.get(k)) for k in ks],
        "k int, centres int, cost double, silhouette double",
    )


# ---------------------------------------------------------------------------
# Offline training and holdout evaluation.
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class TrainingRun:
    model: Model
    model_path: str
    split_dir: str
    train_rows: int
    left_out: int


def train_offline(spark: SparkSession, data_dir: str, out_dir: str | None = None, version: int = 0) -> TrainingRun:
    """Split, read the train side back from CSV, fit scaler and k-means, save the model.

    Rows with a missing or non-finite feature are left out of the fit and
    written to ``left_out`` with the reason.  The model is saved as tables
    (scaler statistics, centres, parameters) under ``models``.
    """
    out_dir = out_dir or fresh_dir(spark, "training")
    files = write_split(spark, data_dir, f"{out_dir}/split")
    train = read_inferred(spark, files.train_path)
    fx.feature_quarantine(train.select("specimen_id", *FEATURES)).write.mode("overwrite").parquet(f"{out_dir}/left_out")
    usable = fx.usable_rows(train.select("specimen_id", LABEL, *FEATURES)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaler = fx.fit_scaler(usable)
        scaled = usable.select("specimen_id", F.array(*scaled_exprs(scaler)).alias("scaled")).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        centers = kmeans_parallel(scaled, "scaled", K, HASH_SEED, ROUNDS, 1e-4)
        scaled.unpersist()
    finally:
        usable.unpersist()
    model = Model(version, scaler, centers)
    model_path = f"{out_dir}/models"
    save_models(spark, model_path, [model])
    params = spark.createDataFrame([(version, json.dumps(KMEANS_PARAMS, sort_keys=True))], "model_version int, params string")
    params.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model_version").parquet(
        f"{model_path}/params"
    )
    left = spark.read.parquet(f"{out_dir}/left_out").count()
    return TrainingRun(model, model_path, f"{out_dir}/split", files.train_rows, left)


def offline_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the offline model and report its centres, sizes and training silhouette."""
    run = train_offline(spark, data_dir)
    model = load_models(spark, run.model_path, [run.model.version])[run.model.version]
    train = read_inferred(spark, f"{run.split_dir}/train")
    rows = fx.usable_rows(train.select("specimen_id", *FEATURES)).select(
        F.array(*scaled_exprs(model.scaler)).alias("scaled")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = sizes_and_costs(rows, "scaled", model.centers)
    # One scalar, repeated on every centre's row.
    score = assignment_silhouette(rows, "scaled", model.centers).first()["silhouette"]
    return sizes.select("cluster_id", "center", "size", F.lit(score).cast("double").alias("silhouette"))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the train side, load the saved model and judge it on the stream side."""
    run = train_offline(spark, data_dir)
    model = load_models(spark, run.model_path, [run.model.version])[run.model.version]
    stream = read_inferred(spark, f"{run.split_dir}/stream")
    rows = fx.usable_rows(stream.select("specimen_id", LABEL, *FEATURES))
    dim = len(FEATURES)
    staged = rows.select(LABEL, F.array(*scaled_exprs(model.scaler)).alias("scaled"))
    xs = [F.col("scaled").getItem(i) for i in range(dim)]
    scored = staged.select(
        LABEL, "scaled", nearest(xs, model.centers.ids, model.centers.vectors).getField("cluster_id").alias("cluster_id")
    ).withColumn("_g", F.lit(0)).persist(StorageLevel.MEMORY_AND_DISK)
    q = ev.group_quality(scored, ["_g"], with_index=False)
    # One row, also where nothing on the stream side can be scored.
    q = spark.range(1).select(F.lit(0).alias("_g")).join(q, "_g", "left").fillna(0, ["rows", "clusters"])
    return q.select(F.col("rows").cast("long").alias("n"), "clusters", "silhouette", "accuracy", "weighted_f1")


def model_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the stored versions, load them back and assign usable specimens."""
    from verdant.operators.clustering import assign_versions

    path = (out_dir or fresh_dir(spark, "models")) + "/models"
    models = given_models(spark, data_dir)
    save_models(spark, path, models)
    loaded = load_models(spark, path)
    rows = usable_specimens(spark, data_dir, ())
    return assign_versions(rows, loaded, ["specimen_id"]).select("specimen_id", "model_version", "cluster_id")
