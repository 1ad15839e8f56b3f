"""Stream jobs over a table of several files, also when they arrive one micro-batch at a time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from verdant.plans.tables import given_models
from verdant.session import fresh_dir, read_table
from verdant.streaming import feeds, scoring
from verdant.streaming.runner import line_stream


@pytest.fixture(scope="module")
def split_dir(spark, small):
    """The small tables, with the deliveries in three part files that share drains."""
    root = fresh_dir(spark, "split")
    lines = read_table(spark, small, "feed_lines")
    lines.repartition(3, F.col("line_id")).write.parquet(f"{root}/feed_lines.parquet")
    for name in ("feeds", "model_scalers", "model_centers"):
        read_table(spark, small, name).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def near(a, b):
    """Equal but for the last digits, in which sums in another order can differ."""
    return all(x == y or (x is not None and y is not None and abs(x - y) < 1e-9) for x, y in zip(a, b, strict=True))


def test_a_folder_of_part_files_is_read_whole(spark, small, split_dir):
    assert rows(feeds.ingest_feed_records(spark, split_dir)) == rows(feeds.ingest_feed_records(spark, small))


def test_drain_metrics_do_not_depend_on_micro_batches(spark, small, split_dir):
    out = fresh_dir(spark, "test")
    stream = line_stream(spark, f"{split_dir}/feed_lines.parquet", max_files_per_trigger=1)
    scoring.score_stream(stream, given_models(spark, small)[0], out, with_metrics=True)
    found = {row.drain_no: row for row in scoring.latest_metrics(spark, out).collect()}
    expected = {row.drain_no: row for row in scoring.stream_batch_metrics(spark, small).collect()}
    assert found.keys() == expected.keys()
    assert scoring.latest_metrics(spark, out).count() == len(expected)
    assert all(near(found[i], expected[i]) for i in expected)
