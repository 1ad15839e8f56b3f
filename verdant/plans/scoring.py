"""Batch jobs that score specimens with the stored models and evaluate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.operators import evaluation as ev
from verdant.operators.clustering import assign_versions, scaled_exprs
from verdant.functions.vectors import nearest
from verdant.plans.tables import given_models, usable_specimens
from verdant.schema import FEATURES
from verdant.session import read_table


def scored_specimens(spark: SparkSession, data_dir: str, with_scaled: bool = False, extra=("species",)) -> DataFrame:
    """Every usable specimen scored with every stored model version."""
    models = given_models(spark, data_dir)
    return assign_versions(usable_specimens(spark, data_dir, extra), models, ["specimen_id", *extra], with_scaled)


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest centre and squared distance per (specimen, model version)."""
    return scored_specimens(spark, data_dir, extra=()).select(
        "specimen_id", "model_version", "cluster_id", "distance"
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable specimen scaled with each version's stored statistics."""
    models = given_models(spark, data_dir)
    base = usable_specimens(spark, data_dir, ())
    entries = [
        F.struct(F.lit(v).cast("int").alias("model_version"), F.array(*scaled_exprs(m.scaler)).alias("scaled"))
        for v, m in sorted(models.items())
    ]
    return base.select("specimen_id", F.explode(F.array(*entries)).alias("_a")).select("specimen_id", "_a.*")


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and within-cluster squared distance for every stored centre."""
    per = scored_specimens(spark, data_dir, extra=()).groupBy("model_version", "cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.sum("distance").alias("cost")
    )
    centers = read_table(spark, data_dir, "model_centers").select("model_version", "cluster_id").distinct()
    return centers.join(per, ["model_version", "cluster_id"], "left").select(
        "model_version",
        "cluster_id",
        F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.coalesce("cost", F.lit(0.0)).cast("double").alias("cost"),
    )


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of each version's assignment, on squared distances."""
    scored = scored_specimens(spark, data_dir, with_scaled=True, extra=())
    xs = [F.col("scaled").getItem(i) for i in range(len(FEATURES))]
    return ev.silhouette(scored, xs, "cluster_id", ["model_version"])


def label_silhouette(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Silhouette with the exact species strings as the clusters."""
    model = given_models(spark, data_dir)[version]
    rows = usable_specimens(spark, data_dir).where(F.col("species").isNotNull())
    xs = scaled_exprs(model.scaler)
    staged = rows.select("species", *[x.alias(f"_x{i}") for i, x in enumerate(xs)])
    out = ev.silhouette(staged, [F.col(f"_x{i}") for i in range(len(xs))], "species", [])
    return out.select("n", F.col("clusters").alias("labels"), "silhouette")


def segment_summary(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Per centre of one version: size, raw feature means and majority label."""
    model = given_models(spark, data_dir)[version]
    rows = usable_specimens(spark, data_dir)
    near = nearest(scaled_exprs(model.scaler), model.centers.ids, model.centers.vectors)
    scored = rows.select("species", *FEATURES, near.getField("cluster_id").alias("cluster_id"))
    sizes = scored.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(f).alias(f"_m{i}") for i, f in enumerate(FEATURES)]
    )
    dom = ev.dominant_labels(ev.contingency(scored, "species", "cluster_id"), "species", "cluster_id")
    ids = spark.createDataFrame([(int(i),) for i in model.centers.ids], "cluster_id int")
    # Both sides are bounded by the number of centres.
    return (
        ids.join(F.broadcast(sizes), "cluster_id", "left")
        .join(F.broadcast(dom), "cluster_id", "left")
        .select(
            "cluster_id",
            F.coalesce("size", F.lit(0)).cast("long").alias("size"),
            F.when(F.col("size") > 0, F.array(*[F.col(f"_m{i}") for i in range(len(FEATURES))])).alias("mean_features"),
            "dominant_class",
            F.coalesce("max_count", F.lit(0)).cast("long").alias("max_count"),
        )
    )


def cluster_migration(spark: SparkSession, data_dir: str, old: int = 0, new: int = 1) -> DataFrame:
    """Specimens per (old cluster, new cluster) pair and their share."""
    models = given_models(spark, data_dir)
    rows = usable_specimens(spark, data_dir, ())
    m0, m1 = models[old], models[new]
    pairs = rows.select(
        nearest(scaled_exprs(m0.scaler), m0.centers.ids, m0.centers.vectors).getField("cluster_id").alias("cluster_v0"),
        nearest(scaled_exprs(m1.scaler), m1.centers.ids, m1.centers.vectors).getField("cluster_id").alias("cluster_v1"),
    )
    counts = pairs.groupBy("cluster_v0", "cluster_v1").agg(F.count(F.lit(1)).alias("specimens"))
    # The pair table is bounded by the product of the two versions' centres.
    total = F.sum("specimens").over(Window.partitionBy())
    return counts.select(
        "cluster_v0", "cluster_v1", F.col("specimens").cast("long").alias("specimens"),
        (F.col("specimens") / total).alias("share"),
    )


def _labelled_scored(spark, data_dir):
    return scored_specimens(spark, data_dir).where(F.col("species").isNotNull())


def cluster_label_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    ct = ev.contingency(_labelled_scored(spark, data_dir), "species", "cluster_id", ["model_version"])
    return ct.select("model_version", "cluster_id", "species", F.col("n").cast("long").alias("n"))


def dominant_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    ct = ev.contingency(_labelled_scored(spark, data_dir), "species", "cluster_id", ["model_version"])
    return ev.dominant_labels(ct, "species", "cluster_id", ["model_version"]).select(
        "model_version", "cluster_id", "dominant_class",
        F.col("max_count").cast("long").alias("max_count"), F.col("labelled").cast("long").alias("labelled"),
    )


def rows_with_dominant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled specimen with its cluster's majority label.

    The majority table has one row per (version, centre), a size bounded by
    the models, so it is broadcast to the scored rows.
    """
    scored = _labelled_scored(spark, data_dir)
    dom = dominant_labels(spark, data_dir).select("model_version", "cluster_id", "dominant_class")
    return scored.join(F.broadcast(dom), ["model_version", "cluster_id"]).select(
        "specimen_id", "model_version", "cluster_id", "species", "dominant_class",
        (F.col("species") == F.col("dominant_class")).alias("matches"),
    )


def relabel_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored specimen with its cluster's majority label (NULL if none)."""
    scored = scored_specimens(spark, data_dir)
    dom = dominant_labels(spark, data_dir).select("model_version", "cluster_id", F.col("dominant_class").alias("mapped_prediction"))
    return scored.join(F.broadcast(dom), ["model_version", "cluster_id"], "left").select(
        "specimen_id", "model_version", "cluster_id", "species", "mapped_prediction"
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = (
        usable_specimens(spark, data_dir).where(F.col("species").isNotNull())
        .groupBy("species").agg(F.count(F.lit(1)).alias("count"))
    )
    return ev.label_index(counts, "species", "count").select(
        "species", F.col("count").cast("long").alias("count"), "label_index"
    )


def evaluation_frame(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """true_label, cluster as a double and the label's frequency index.

    The label index table has one row per distinct label, a size bounded by
    the label vocabulary rather than by the rows, and is broadcast.
    """
    scored = _labelled_scored(spark, data_dir).where(F.col("model_version") == version)
    idx = label_index(spark, data_dir).select("species", "label_index")
    return scored.join(F.broadcast(idx), "species").select(
        "specimen_id", F.col("species").alias("true_label"),
        F.col("cluster_id").cast("double").alias("prediction"),
        F.col("label_index").alias("indexed_label"),
    )


def _versions_ct(spark, data_dir):
    return ev.contingency(_labelled_scored(spark, data_dir), "species", "cluster_id", ["model_version"])


def label_metrics_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.label_metrics(_versions_ct(spark, data_dir), by=["model_version"], align="majority")


def label_metrics_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.label_metrics(_versions_ct(spark, data_dir), by=["model_version"], align="index")


def purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled specimens in a cluster with their own label, for every model version, also one without any."""
    found = ev.purity(_versions_ct(spark, data_dir), by=["model_version"])
    versions = read_table(spark, data_dir, "model_centers").select("model_version").distinct()
    return versions.join(found, "model_version", "left").fillna(0, ["n", "matched", "purity"])


def per_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.per_label_report(_versions_ct(spark, data_dir), by=["model_version"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the stored tables, used to test these jobs.
# ---------------------------------------------------------------------------

_DIM = len(FEATURES)


def _scaled_list(prefix: str = "u.") -> str:
    parts = [
        f"CASE WHEN sv.s{i} = 0 THEN 0.0 ELSE ({prefix}{f} - sv.m{i}) / sv.s{i} END" for i, f in enumerate(FEATURES)
    ]
    return "[" + ", ".join(parts) + "]"


def _distance(a: str, b: str) -> str:
    return " + ".join(f"({a}[{i + 1}] - {b}[{i + 1}]) * ({a}[{i + 1}] - {b}[{i + 1}])" for i in range(_DIM))


SCALER_VECTORS_SQL = (
    "SELECT model_version, "
    + ", ".join(
        f"max(mean) FILTER (WHERE position = {i}) AS m{i}, max(std) FILTER (WHERE position = {i}) AS s{i}"
        for i in range(_DIM)
    )
    + " FROM (SELECT DISTINCT model_version, position, mean, std FROM model_scalers) GROUP BY model_version"
)

SCALED_SPECIMENS_SQL = f"""SELECT u.specimen_id, u.species, sv.model_version, {_scaled_list()} AS scaled
FROM (SELECT * FROM specimens WHERE {' AND '.join(f'coalesce(isfinite({f}), false)' for f in FEATURES)}) u
CROSS JOIN ({SCALER_VECTORS_SQL}) sv"""

ASSIGNED_SPECIMENS_SQL = f"""SELECT specimen_id, species, model_version, cluster_id, distance, scaled FROM (
  SELECT s.specimen_id, s.species, s.model_version, c.cluster_id, s.scaled, {_distance('s.scaled', 'c.center')} AS distance,
         row_number() OVER (PARTITION BY s.specimen_id, s.model_version
                            ORDER BY {_distance('s.scaled', 'c.center')}, c.cluster_id) AS rn
  FROM ({SCALED_SPECIMENS_SQL}) s
  JOIN (SELECT DISTINCT model_version, cluster_id, center FROM model_centers) c USING (model_version)
) WHERE rn = 1"""

ASSIGNMENTS_SQL = f"SELECT specimen_id, model_version, cluster_id, distance FROM ({ASSIGNED_SPECIMENS_SQL})"

MODEL_ASSIGNMENTS_SQL = f"SELECT specimen_id, model_version, cluster_id FROM ({ASSIGNED_SPECIMENS_SQL})"

STANDARDIZED_SQL = f"SELECT specimen_id, model_version, scaled FROM ({SCALED_SPECIMENS_SQL})"

CENTRE_COSTS_SQL = f"""SELECT c.model_version, c.cluster_id, coalesce(count(a.specimen_id), 0) AS size,
  coalesce(sum(a.distance), 0.0) AS cost
FROM (SELECT DISTINCT model_version, cluster_id FROM model_centers) c
LEFT JOIN ({ASSIGNED_SPECIMENS_SQL}) a USING (model_version, cluster_id)
GROUP BY c.model_version, c.cluster_id"""

CLUSTER_PAIRS_SQL = f"""WITH a AS ({ASSIGNED_SPECIMENS_SQL}),
p AS (SELECT a0.cluster_id AS cluster_v0, a1.cluster_id AS cluster_v1
      FROM a a0 JOIN a a1 ON a0.specimen_id = a1.specimen_id AND a0.model_version = 0 AND a1.model_version = 1)
SELECT cluster_v0, cluster_v1, count(*) AS specimens, count(*) / (SELECT count(*) FROM p) AS share
FROM p GROUP BY 1, 2"""

LABEL_COUNTS_SQL = f"""SELECT model_version, cluster_id, species, count(*) AS n
FROM ({ASSIGNED_SPECIMENS_SQL}) WHERE species IS NOT NULL GROUP BY 1, 2, 3"""

MAJORITY_LABELS_SQL = f"""SELECT model_version, cluster_id, dominant_class, max_count, labelled FROM (
  SELECT model_version, cluster_id, species AS dominant_class, n AS max_count,
         sum(n) OVER (PARTITION BY model_version, cluster_id) AS labelled,
         row_number() OVER (PARTITION BY model_version, cluster_id ORDER BY n DESC, encode(species)) AS rn
  FROM ({LABEL_COUNTS_SQL})
) WHERE rn = 1"""

ROWS_WITH_MAJORITY_SQL = f"""SELECT a.specimen_id, a.model_version, a.cluster_id, a.species, d.dominant_class,
  a.species = d.dominant_class AS matches
FROM ({ASSIGNED_SPECIMENS_SQL}) a JOIN ({MAJORITY_LABELS_SQL}) d USING (model_version, cluster_id)
WHERE a.species IS NOT NULL"""

MAPPED_LABELS_SQL = f"""SELECT a.specimen_id, a.model_version, a.cluster_id, a.species, d.dominant_class AS mapped_prediction
FROM ({ASSIGNED_SPECIMENS_SQL}) a LEFT JOIN ({MAJORITY_LABELS_SQL}) d USING (model_version, cluster_id)"""

LABEL_RANKS_SQL = f"""SELECT species, count(*) AS count,
  CAST(row_number() OVER (ORDER BY count(*) DESC, encode(species)) - 1 AS DOUBLE) AS label_index
FROM (SELECT * FROM specimens WHERE {' AND '.join(f'coalesce(isfinite({f}), false)' for f in FEATURES)}) u
WHERE species IS NOT NULL GROUP BY species"""

EVALUATION_ROWS_SQL = f"""SELECT a.specimen_id, a.species AS true_label, CAST(a.cluster_id AS DOUBLE) AS prediction,
  r.label_index AS indexed_label
FROM ({ASSIGNED_SPECIMENS_SQL}) a JOIN ({LABEL_RANKS_SQL}) r USING (species)
WHERE a.model_version = 0"""

_PER_LABEL_MAJORITY = f"""WITH ct AS ({LABEL_COUNTS_SQL}),
dom AS ({MAJORITY_LABELS_SQL}),
t AS (SELECT model_version, species, sum(n) AS t FROM ct GROUP BY 1, 2),
p AS (SELECT model_version, dominant_class AS species, sum(labelled) AS p, sum(max_count) AS tp FROM dom GROUP BY 1, 2),
per AS (SELECT t.model_version, t.species, t.t, coalesce(p.p, 0) AS p, coalesce(p.tp, 0) AS tp
        FROM t LEFT JOIN p USING (model_version, species))"""

MAJORITY_METRICS_SQL = f"""{_PER_LABEL_MAJORITY},
tot AS (SELECT model_version, sum(t) AS n FROM per GROUP BY 1)
SELECT model_version, CAST(tot.n AS BIGINT) AS n, sum(tp) / tot.n AS accuracy,
  sum(t / tot.n * tp / t) AS weighted_recall, sum(t / tot.n * 2 * tp / (t + p)) AS weighted_f1
FROM per JOIN tot USING (model_version) GROUP BY model_version, tot.n"""

PER_LABEL_SQL = f"""{_PER_LABEL_MAJORITY}
SELECT model_version, species, CAST(t AS BIGINT) AS support, CAST(p AS BIGINT) AS predicted, CAST(tp AS BIGINT) AS tp,
  CAST(p - tp AS BIGINT) AS fp, CAST(t - tp AS BIGINT) AS fn,
  CASE WHEN p > 0 THEN tp / p END AS precision, tp / t AS recall, 2 * tp / (t + p) AS f1
FROM per"""

PURITY_SQL = f"""SELECT model_version, CAST(sum(labelled) AS BIGINT) AS n, CAST(sum(max_count) AS BIGINT) AS matched,
  coalesce(sum(max_count) / nullif(sum(labelled), 0), 0.0) AS purity
FROM ({MAJORITY_LABELS_SQL}) GROUP BY model_version"""

INDEX_METRICS_SQL = f"""WITH ct AS ({LABEL_COUNTS_SQL}),
t AS (SELECT model_version, species, sum(n) AS t FROM ct GROUP BY 1, 2),
idx AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY t DESC, encode(species)) - 1 AS j FROM t),
p AS (SELECT model_version, cluster_id AS j, sum(n) AS p FROM ct GROUP BY 1, 2),
tp AS (SELECT ct.model_version, idx.j, sum(ct.n) AS tp FROM ct JOIN idx USING (model_version, species)
       WHERE ct.cluster_id = idx.j GROUP BY 1, 2),
per AS (SELECT idx.model_version, idx.t, coalesce(p.p, 0) AS p, coalesce(tp.tp, 0) AS tp
        FROM idx LEFT JOIN p USING (model_version, j) LEFT JOIN tp USING (model_version, j)),
tot AS (SELECT model_version, sum(t) AS n FROM per GROUP BY 1)
SELECT model_version, CAST(tot.n AS BIGINT) AS n, sum(tp) / tot.n AS accuracy,
  sum(t / tot.n * tp / t) AS weighted_recall, sum(t / tot.n * 2 * tp / (t + p)) AS weighted_f1
FROM per JOIN tot USING (model_version) GROUP BY model_version, tot.n"""


def pairwise_silhouette_sql(rows_sql: str, group: str, cluster: str, vector: str) -> str:
    """Silhouette by its pairwise definition, for testing the pair-free formula."""
    return f"""WITH r AS (SELECT row_number() OVER () AS rid, {group} AS g, {cluster} AS c, {vector} AS v FROM ({rows_sql})),
pairs AS (
  SELECT a.rid, a.g, a.c AS own, b.c AS other, {_distance('a.v', 'b.v')} AS d
  FROM r a JOIN r b ON a.g IS NOT DISTINCT FROM b.g AND a.rid <> b.rid
),
per AS (SELECT rid, g, own, other, avg(d) AS md, count(*) AS cnt FROM pairs GROUP BY 1, 2, 3, 4),
sizes AS (SELECT g, c, count(*) AS n FROM r GROUP BY 1, 2),
ab AS (
  SELECT r.rid, r.g, s.n AS n_own,
    coalesce(max(per.md) FILTER (WHERE per.other = r.c), 0.0) AS a,
    min(per.md) FILTER (WHERE per.other <> r.c) AS b
  FROM r JOIN sizes s ON s.g IS NOT DISTINCT FROM r.g AND s.c = r.c
  LEFT JOIN per ON per.rid = r.rid
  GROUP BY r.rid, r.g, s.n
),
sv AS (SELECT g, CASE WHEN n_own = 1 OR a = b THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s, b FROM ab),
cl AS (SELECT g, count(*) AS clusters FROM sizes GROUP BY g)
SELECT sv.g, count(*) AS n, CAST(cl.clusters AS INTEGER) AS clusters,
  CASE WHEN cl.clusters >= 2 THEN avg(sv.s) END AS silhouette
FROM sv JOIN cl ON cl.g IS NOT DISTINCT FROM sv.g GROUP BY sv.g, cl.clusters"""


SILHOUETTE_BY_VERSION_SQL = (
    "SELECT g AS model_version, n, clusters, silhouette FROM ("
    + pairwise_silhouette_sql(ASSIGNED_SPECIMENS_SQL, "model_version", "cluster_id", "scaled")
    + ")"
)

LABEL_SILHOUETTE_SQL = (
    "SELECT n, clusters AS labels, silhouette FROM ("
    + pairwise_silhouette_sql(
        f"SELECT * FROM ({SCALED_SPECIMENS_SQL}) WHERE model_version = 0 AND species IS NOT NULL", "0", "species", "scaled"
    )
    + ")"
)

SEGMENTS_SQL = f"""WITH a AS (SELECT * FROM ({ASSIGNED_SPECIMENS_SQL}) WHERE model_version = 0),
raw AS (SELECT a.cluster_id, a.species, {', '.join(f'sp.{f}' for f in FEATURES)}
        FROM a JOIN specimens sp USING (specimen_id)),
sz AS (SELECT cluster_id, count(*) AS size, [{', '.join(f'avg({f})' for f in FEATURES)}] AS mean_features
       FROM raw GROUP BY cluster_id),
dom AS (SELECT * FROM ({MAJORITY_LABELS_SQL}) WHERE model_version = 0)
SELECT c.cluster_id, coalesce(sz.size, 0) AS size, sz.mean_features, dom.dominant_class,
  coalesce(dom.max_count, 0) AS max_count
FROM (SELECT DISTINCT cluster_id FROM model_centers WHERE model_version = 0) c
LEFT JOIN sz USING (cluster_id) LEFT JOIN dom USING (cluster_id)"""
