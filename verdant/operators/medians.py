"""Exact medians per group, without gathering a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Quantiles that enclose the median, and the accuracy of their estimate (errors of 1/ACCURACY of the rows).
BRACKET, ACCURACY = (0.499, 0.501), 10_000


def grouped_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and ``median`` of the finite numbers in ``value``: the mean of the middle two for an even count.

    Estimated quantiles enclose the median of each group.  Values below them are
    only counted, and the few in between are counted by value and put in order.
    """
    df = df.select(key, value).where(F.col(value).isNotNull())
    groups = df.groupBy(key).agg(
        F.count("*").alias("_n"), F.percentile_approx(value, list(BRACKET), ACCURACY).alias("_bracket")
    )
    counts = (
        df.join(groups, key)
        .where(F.col(value) <= F.col("_bracket")[1])
        # All values below the bracket count as one, which comes first.
        .groupBy(key, "_n", F.when(F.col(value) >= F.col("_bracket")[0], F.col(value)).alias("_value"))
        .agg(F.count("*").alias("_rows"))
    )
    reached = F.sum("_rows").over(Window.partitionBy(key).orderBy(F.col("_value").asc_nulls_first()))
    middle = [F.min(F.when(F.col("_reached") >= rank, F.col("_value"))) for rank in (F.expr("(_n + 1) div 2"), F.expr("_n div 2 + 1"))]
    return counts.withColumn("_reached", reached).groupBy(key).agg(((middle[0] + middle[1]) / 2).alias("median"))
