"""Unusual records against SQL, and exact medians against the standard library."""

from __future__ import annotations

import random
import re
from statistics import median

import pytest
from oracle import assert_same

from verdant.operators.medians import grouped_medians
from verdant.plans import unusual


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_stored_records(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(unusual.flag_unusual_records(spark, data_dir), data_dir, unusual.FAR_RECORDS_SQL)


def test_medians_are_exact(spark):
    rng = random.Random(1)
    groups = {
        "one": [3.5],
        "two": [1.0, 2.0],
        "even": [rng.random() for _ in range(30_000)],
        "odd": [rng.gauss(0, 1) for _ in range(30_001)],
        "ties": [1.0] * 15_000 + [2.0] * 15_000,
        "equal": [7.0] * 20_001,
    }
    rows = [(k, v) for k, vs in groups.items() for v in vs] + [("one", None), ("none", None)]
    found = grouped_medians(spark.createDataFrame(rows, "k string, v double"), "k", "v").collect()
    assert {row.k: row["median"] for row in found} == {k: median(vs) for k, vs in groups.items()}


def test_each_line_is_parsed_once(spark, small):
    plan = unusual.flag_unusual_records(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_generated_code_is_small_enough_to_be_compiled(spark, small):
    """The JVM only interprets methods of more than 8000 bytes, for every row."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = unusual.flag_unusual_records(spark, small)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", plan)]
    assert sizes and max(sizes) <= 8000
