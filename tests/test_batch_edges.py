"""Batch jobs on rows at the edge: time zones, text that looks like numbers, nothing to score."""

from __future__ import annotations

from pyspark.sql import functions as F

from verdant.plans import feeds, preparation, scoring, training
from verdant.session import fresh_dir, read_table


def altered(spark, small, **columns):
    """The small tables with some specimen columns replaced."""
    root = fresh_dir(spark, "altered")
    read_table(spark, small, "specimens").withColumns(columns).write.parquet(f"{root}/specimens.parquet")
    for name in ("model_scalers", "model_centers"):
        read_table(spark, small, name).write.parquet(f"{root}/{name}.parquet")
    return root


def test_hours_and_delays_do_not_depend_on_the_time_zone(spark, small):
    def run():
        jobs = (feeds.feed_activity_hourly, feeds.late_line_report)
        return [sorted(str(row) for row in job(spark, small).collect()) for job in jobs]

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        expected = run()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert run() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_text_that_looks_like_numbers_survives_csv(spark, small):
    root = altered(spark, small, species=F.lit("007"))
    assert {row.species for row in preparation.read_split_csv(spark, root).select("species").distinct().collect()} == {"007"}


def test_every_version_has_a_purity(spark, small):
    root = altered(spark, small, species=F.lit(None).cast("string"))
    found = sorted(tuple(row) for row in scoring.purity(spark, root).collect())
    assert found == [(0, 0, 0, 0.0), (1, 0, 0, 0.0)]


def test_holdout_without_usable_rows_gives_one_row(spark, small):
    sides = preparation.split_sides(spark, small).where("split = 'stream'").select("specimen_id", F.lit(True).alias("out"))
    root = fresh_dir(spark, "altered")
    table = read_table(spark, small, "specimens").join(sides, "specimen_id", "left")
    table = table.withColumn("sepal_width", F.when(F.col("out").isNull(), F.col("sepal_width"))).drop("out")
    table.write.parquet(f"{root}/specimens.parquet")
    assert [row.n for row in training.holdout_evaluation(spark, root).collect()] == [0]
