"""Records that fit no known group, to be looked at before a model is trained on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.vectors import nearest
from verdant.operators.clustering import scaled_exprs
from verdant.operators.features import usable_rows
from verdant.operators.ingest import classify_lines, valid_records
from verdant.operators.medians import grouped_medians
from verdant.plans.feeds import CLASSIFIED_LINES_SQL
from verdant.plans.scoring import ASSIGNED_SPECIMENS_SQL, SCALER_VECTORS_SQL
from verdant.plans.tables import feed_lines, given_models, usable_specimens
from verdant.schema import FEATURES
from verdant.sources.models import Model

# A record is unusual from this many typical distances of its cluster on.
FACTOR = 2.0

_SCALED = "[" + ", ".join(f"CASE WHEN s{i} = 0 THEN 0.0 ELSE ({f} - m{i}) / s{i} END" for i, f in enumerate(FEATURES)) + "]"

# Distances with the list functions of SQL, and the built-in median.
FAR_RECORDS_SQL = f"""WITH {CLASSIFIED_LINES_SQL},
centres AS (SELECT DISTINCT cluster_id, center FROM model_centers WHERE model_version = 0),
typical AS (
  SELECT cluster_id, median(sqrt(distance)) AS typical_distance
  FROM ({ASSIGNED_SPECIMENS_SQL}) WHERE model_version = 0 GROUP BY cluster_id
), every AS (
  SELECT 'specimen' AS source, specimen_id AS record_id, {', '.join(FEATURES)} FROM specimens
  WHERE {' AND '.join(f'coalesce(isfinite({f}), false)' for f in FEATURES)}
  UNION ALL
  SELECT 'feed', line_id, {', '.join(f'any_value({f})' for f in FEATURES)} FROM records GROUP BY line_id
), scaled AS (
  SELECT source, record_id, {_SCALED} AS x FROM every CROSS JOIN ({SCALER_VECTORS_SQL}) WHERE model_version = 0
), near AS (
  SELECT source, record_id, x, arg_min(struct_pack(cluster_id, center), (list_distance(x, center), cluster_id)) AS c,
         min(list_distance(x, center)) AS distance
  FROM scaled CROSS JOIN centres GROUP BY source, record_id, x
)
SELECT source, record_id, c.cluster_id, distance, typical_distance,
       {list(FEATURES)}[list_position(d, list_max(d))] AS main_feature
FROM (SELECT *, [abs(x[i] - c.center[i]) FOR i IN range(1, {len(FEATURES) + 1})] AS d FROM near) n
LEFT JOIN typical t ON t.cluster_id = n.c.cluster_id
WHERE typical_distance IS NULL OR distance > {FACTOR} * typical_distance"""


def with_distances(records: DataFrame, model: Model) -> DataFrame:
    """Add the nearest cluster, the distance from its centre and the feature that differs most."""
    xs = scaled_exprs(model.scaler)
    scaled = records.withColumn("_scaled", F.array(*xs))
    near = nearest([F.col("_scaled")[i] for i in range(len(xs))], model.centers.ids, model.centers.vectors)
    scaled = scaled.withColumn("_near", near)
    centre = F.create_map(
        *[part for i, c in zip(model.centers.ids, model.centers.vectors) for part in (F.lit(int(i)), F.array(*map(F.lit, c)))]
    )
    gaps = [
        F.struct(F.abs(F.col("_scaled")[i] - F.col("_centre")[i]).alias("gap"), F.lit(-i).alias("order"), F.lit(f).alias("feature"))
        for i, f in enumerate(FEATURES)
    ]
    return scaled.withColumn("_centre", centre[F.col("_near.cluster_id")]).select(
        "source",
        "record_id",
        F.col("_near.cluster_id").alias("cluster_id"),
        F.sqrt("_near.distance").alias("distance"),
        F.greatest(*gaps).getField("feature").alias("main_feature"),
    )


def unusual_records(known: DataFrame, arriving: DataFrame, model: Model, factor: float = FACTOR) -> DataFrame:
    """Rows of both tables that lie more than ``factor`` typical distances from their centre.

    Both have ``source``, ``record_id`` and the usable features.  The typical
    distance of a cluster is the median over its ``known`` rows; where it has
    none, each of its rows is unusual.
    """
    known = with_distances(known, model)
    typical = grouped_medians(known, "cluster_id", "distance").withColumnRenamed("median", "typical_distance")
    far = F.col("typical_distance").isNull() | (F.col("distance") > factor * F.col("typical_distance"))
    return (
        known.unionByName(with_distances(arriving, model))
        .join(F.broadcast(typical), "cluster_id", "left")  # one row per centre of the model
        .where(far)
        .select("source", "record_id", "cluster_id", "distance", "typical_distance", "main_feature")
    )


def flag_unusual_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens and streamed records far from every group of the offline model, such as unit slips or new species."""
    specimens = usable_specimens(spark, data_dir, ()).select(
        F.lit("specimen").alias("source"), F.col("specimen_id").alias("record_id"), *FEATURES
    )
    first = feed_lines(spark, data_dir).groupBy("line_id").agg(F.min(F.struct("received_at", "value")).alias("first"))
    records = usable_rows(valid_records(classify_lines(first.select("line_id", "first.value")), ["line_id"]))
    streamed = records.select(F.lit("feed").alias("source"), F.col("line_id").alias("record_id"), *FEATURES)
    return unusual_records(specimens, streamed, given_models(spark, data_dir)[0])
