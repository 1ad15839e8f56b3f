"""Batch jobs that prepare specimens for clustering: split, CSV, features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.operators import features as fx
from verdant.operators.sampling import shuffle_positions, split_exact
from verdant.operators.sampling import split_summary as summarize_split
from verdant.plans.tables import specimens, usable_specimens
from verdant.schema import FEATURES, SPECIMEN_SCHEMA
from verdant.session import fresh_dir
from verdant.sources.csv import read_csv, write_csv

SPLIT_SEED = 42
TRAIN_RATIO = 0.8


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible position from 0 for every specimen (seed 42)."""
    return shuffle_positions(specimens(spark, data_dir).select("specimen_id"), ["specimen_id"], SPLIT_SEED).select(
        "specimen_id", "position"
    )


def split_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """specimen_id and its side, 'train' or 'stream', of the 80/20 split."""
    return split_exact(specimens(spark, data_dir).select("specimen_id"), ["specimen_id"], TRAIN_RATIO, SPLIT_SEED).select(
        "specimen_id", "split"
    )


@dataclass(frozen=True)
class SplitFiles:
    train_path: str
    stream_path: str
    train_rows: int
    stream_rows: int


def write_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> SplitFiles:
    """Split all specimens 80/20 and write each side as a CSV folder.

    The side of each row is computed once and stored under ``out_dir`` so
    the two CSV writes and the row counts read a materialised table instead
    of repeating the shuffle.
    """
    out_dir = out_dir or fresh_dir(spark, "split")
    rows = specimens(spark, data_dir)
    sides = split_exact(rows.select("specimen_id"), ["specimen_id"], TRAIN_RATIO, SPLIT_SEED).select("specimen_id", "split")
    sides.write.mode("overwrite").parquet(f"{out_dir}/sides")
    stored = spark.read.parquet(f"{out_dir}/sides")
    labelled = rows.join(stored, "specimen_id")
    cols = [f.name for f in SPECIMEN_SCHEMA.fields]
    write_csv(labelled.where(F.col("split") == "train").select(*cols), f"{out_dir}/train")
    write_csv(labelled.where(F.col("split") == "stream").select(*cols), f"{out_dir}/stream")
    counts = {r["split"]: int(r["n"]) for r in stored.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    return SplitFiles(f"{out_dir}/train", f"{out_dir}/stream", counts.get("train", 0), counts.get("stream", 0))


def split_train_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both sides as CSV and return each specimen's side."""
    files = write_split(spark, data_dir)
    sides = spark.read.parquet(files.train_path.rsplit("/", 1)[0] + "/sides")
    return sides.select("specimen_id", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = specimens(spark, data_dir).select("specimen_id", "species")
    sides = split_sides(spark, data_dir)
    return summarize_split(rows.join(sides, "specimen_id"), "species", "split")


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write specimens as CSV and read the folder back with the table's schema."""
    path = fresh_dir(spark, "csv") + "/specimens"
    write_csv(specimens(spark, data_dir).select(*SPECIMEN_SCHEMA.fieldNames()), path)
    return read_csv(spark, path, SPECIMEN_SCHEMA)


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a specimens CSV folder with inferred types, as the offline trainer does.

    Inference picks the narrowest type for the text; integral ids are then
    widened to 64 bits and number columns to double, which keeps every
    value, so the result has the stored table's types.
    """
    raw = read_csv(spark, path)
    # Text that looks like numbers or dates ("007") would not survive a cast there and back.
    texts = {f.name for f in SPECIMEN_SCHEMA.fields if isinstance(f.dataType, T.StringType)}
    if any(raw.schema[name].dataType != T.StringType() for name in texts):
        as_text = [T.StructField(f.name, T.StringType() if f.name in texts else f.dataType) for f in raw.schema]
        raw = read_csv(spark, path, T.StructType(as_text))
    cols = []
    for f in SPECIMEN_SCHEMA.fields:
        c = F.col(f"`{f.name}`")
        cols.append(c.cast(f.dataType).alias(f.name) if raw.schema[f.name].dataType != f.dataType else c)
    return raw.select(*cols)


def read_split_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train-side CSV folder read back with its header and inferred types."""
    files = write_split(spark, data_dir)
    return read_inferred(spark, files.train_path)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.feature_vectors(specimens(spark, data_dir))


def feature_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.feature_quarantine(specimens(spark, data_dir).select("specimen_id", *FEATURES))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable specimens on the train side of the split."""
    return usable_specimens(spark, data_dir).join(
        split_sides(spark, data_dir).where(F.col("split") == "train"), "specimen_id", "left_semi"
    )


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.scaler_statistics(training_rows(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.approx_quantiles(usable_specimens(spark, data_dir, ())).select(
        "feature", F.col("n").cast("long").alias("n"), "p01", "p50", "p99"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the stored tables, used to test these jobs.
# ---------------------------------------------------------------------------

USABLE_SPECIMENS_SQL = "SELECT * FROM specimens WHERE " + " AND ".join(f"coalesce(isfinite({f}), false)" for f in FEATURES)

SHUFFLE_POSITIONS_SQL = """SELECT specimen_id,
  row_number() OVER (ORDER BY md5('42:' || CAST(specimen_id AS VARCHAR)), specimen_id) - 1 AS position
FROM specimens"""

SPLIT_SIDES_SQL = f"""WITH pos AS ({SHUFFLE_POSITIONS_SQL}),
n AS (SELECT count(*) AS n FROM specimens)
SELECT specimen_id, CASE WHEN position < floor(n * 0.8) THEN 'train' ELSE 'stream' END AS split FROM pos, n"""

SPLIT_COUNTS_SQL = f"""WITH sides AS ({SPLIT_SIDES_SQL}),
j AS (SELECT s.split, sp.species FROM sides s JOIN specimens sp USING (specimen_id))
SELECT split, species, false AS all_labels, count(*) AS rows FROM j GROUP BY split, species
UNION ALL
SELECT split, NULL, true, count(*) FROM j GROUP BY split"""

FEATURE_VECTORS_SQL = f"""SELECT specimen_id, species, [{', '.join(FEATURES)}] AS features FROM ({USABLE_SPECIMENS_SQL})"""

UNUSABLE_SPECIMENS_SQL = f"""SELECT specimen_id,
  CASE WHEN {' OR '.join(f'{f} IS NULL' for f in FEATURES)} THEN 'null_feature' ELSE 'non_finite_feature' END AS reason,
  CASE WHEN {' OR '.join(f'{f} IS NULL' for f in FEATURES)}
       THEN coalesce({', '.join(f"CASE WHEN {f} IS NULL THEN '{f}' END" for f in FEATURES)})
       ELSE coalesce({', '.join(f"CASE WHEN NOT isfinite({f}) THEN '{f}' END" for f in FEATURES)}) END AS first_feature
FROM specimens
WHERE NOT ({' AND '.join(f'coalesce(isfinite({f}), false)' for f in FEATURES)})"""

TRAINING_STATISTICS_SQL = f"""WITH train AS (
  SELECT u.* FROM ({USABLE_SPECIMENS_SQL}) u JOIN ({SPLIT_SIDES_SQL}) s USING (specimen_id) WHERE s.split = 'train'
)
""" + "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{f}' AS feature, count(*) AS n, avg({f}) AS mean, "
    f"CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp({f}) END AS std FROM train"
    for i, f in enumerate(FEATURES)
)

SPECIMENS_SQL = "SELECT " + ", ".join(SPECIMEN_SCHEMA.fieldNames()) + " FROM specimens"

TRAIN_SIDE_SPECIMENS_SQL = f"""SELECT sp.* FROM ({SPECIMENS_SQL}) sp JOIN ({SPLIT_SIDES_SQL}) s USING (specimen_id)
WHERE s.split = 'train'"""
