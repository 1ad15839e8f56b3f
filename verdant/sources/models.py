"""K-means models as small immutable values, and their storage.

A model is a scaler (feature names, means, deviations) plus centres.  It is
stored as two small Parquet tables per version (``scaler`` and ``centers``),
so any Spark reader can load it and nothing depends on a local file system.
Only model-sized data is ever brought to the driver, and every collect is
bounded.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.sources.local import local_frame

# Upper bound on the rows of a model table brought to the driver.  A k-means
# model has k centres and one scaler row per feature, so real models stay
# far below it; anything larger is not a model and is refused.
MAX_MODEL_ROWS = 100_000


@dataclass(frozen=True)
class Scaler:
    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]


@dataclass(frozen=True)
class Centers:
    ids: tuple[int, ...]
    vectors: tuple[tuple[float, ...], ...]

    @property
    def k(self) -> int:
        return len(self.ids)


@dataclass(frozen=True)
class Model:
    version: int
    scaler: Scaler
    centers: Centers


SCALER_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.IntegerType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("feature", T.StringType(), False),
        T.StructField("mean", T.DoubleType(), False),
        T.StructField("std", T.DoubleType(), False),
    ]
)

CENTERS_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.IntegerType(), False),
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
    ]
)


def collect_bounded(df: DataFrame, limit: int = MAX_MODEL_ROWS) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"model table has more than {limit} rows; refusing to collect it")
    return rows


def scalers_from_table(df: DataFrame) -> dict[int, Scaler]:
    """Scaler per model_version from a (model_version, position, feature, mean, std) table."""
    rows = collect_bounded(df.select("model_version", "position", "feature", "mean", "std").distinct())
    by_version: dict[int, list] = {}
    for r in rows:
        by_version.setdefault(int(r["model_version"]), []).append(r)
    out = {}
    for v, rs in by_version.items():
        rs.sort(key=lambda r: r["position"])
        out[v] = Scaler(
            tuple(r["feature"] for r in rs),
            tuple(float(r["mean"]) for r in rs),
            tuple(float(r["std"]) for r in rs),
        )
    return out


def centers_from_table(df: DataFrame) -> dict[int, Centers]:
    """Centres per model_version from a (model_version, cluster_id, center) table."""
    rows = collect_bounded(df.select("model_version", "cluster_id", "center").dropDuplicates(["model_version", "cluster_id"]))
    by_version: dict[int, list] = {}
    for r in rows:
        by_version.setdefault(int(r["model_version"]), []).append(r)
    out = {}
    for v, rs in by_version.items():
        rs.sort(key=lambda r: r["cluster_id"])
        out[v] = Centers(
            tuple(int(r["cluster_id"]) for r in rs),
            tuple(tuple(float(x) for x in r["center"]) for r in rs),
        )
    return out


def models_from_tables(scalers: DataFrame, centers: DataFrame) -> dict[int, Model]:
    """Pair each version's scaler with its centres."""
    sc = scalers_from_table(scalers)
    ce = centers_from_table(centers)
    return {v: Model(v, sc[v], ce[v]) for v in sorted(ce) if v in sc}


def trained_at_from_table(centers: DataFrame) -> dict[int, object]:
    rows = collect_bounded(centers.groupBy("model_version").agg(F.max("trained_at").alias("t")))
    return {int(r["model_version"]): r["t"] for r in rows}


def scaler_table(spark: SparkSession, models: Iterable[Model]) -> DataFrame:
    rows = [
        (m.version, i, f, mu, sd)
        for m in models
        for i, (f, mu, sd) in enumerate(zip(m.scaler.features, m.scaler.means, m.scaler.stds))
    ]
    return local_frame(spark, rows, SCALER_SCHEMA)


def centers_table(spark: SparkSession, models: Iterable[Model]) -> DataFrame:
    rows = [
        (m.version, cid, list(vec))
        for m in models
        for cid, vec in zip(m.centers.ids, m.centers.vectors)
    ]
    return local_frame(spark, rows, CENTERS_SCHEMA)


def save_models(spark: SparkSession, path: str, models: Sequence[Model] | Mapping[int, Model]) -> None:
    """Write model versions under ``path``, replacing those versions.

    Each version lands in its own ``model_version=N`` partition of the
    ``scaler`` and ``centers`` tables, written with dynamic partition
    overwrite, so saving a version again replaces it and leaves the others.
    """
    ms = list(models.values()) if isinstance(models, Mapping) else list(models)
    for name, df in (("scaler", scaler_table(spark, ms)), ("centers", centers_table(spark, ms))):
        (
            df.coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("model_version")
            .parquet(f"{path}/{name}")
        )


def load_models(spark: SparkSession, path: str, versions: Iterable[int] | None = None) -> dict[int, Model]:
    """Read the saved versions (all, or the ones given) back into values."""
    sc = spark.read.parquet(f"{path}/scaler")
    ce = spark.read.parquet(f"{path}/centers")
    if versions is not None:
        vs = [int(v) for v in versions]
        sc = sc.where(F.col("model_version").isin(vs))
        ce = ce.where(F.col("model_version").isin(vs))
    return models_from_tables(sc, ce)
