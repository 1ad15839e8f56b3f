"""Feature selection, validation, scaler fitting and standardisation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.numbers import is_finite
from verdant.schema import FEATURES
from verdant.sources.models import Scaler


def usable(features: Sequence[str] = FEATURES) -> Column:
    """True when every feature is non-NULL and finite."""
    return reduce(and_, [F.coalesce(is_finite(F.col(f)), F.lit(False)) for f in features])


def usable_rows(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows that can be clustered.  NULL checks reach the Parquet scan."""
    return df.where(reduce(and_, [F.col(f).isNotNull() for f in features])).where(usable(features))


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    return F.array(*[F.col(f).cast("double") for f in features])


def feature_vectors(
    df: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ("specimen_id", "species")
) -> DataFrame:
    """Usable rows with their features packed into one array in vector order."""
    return usable_rows(df, features).select(*keep, feature_array(features).alias("features"))


def feature_quarantine(
    df: DataFrame, features: Sequence[str] = FEATURES, key: str = "specimen_id"
) -> DataFrame:
    """Rows that cannot be clustered, with the reason and the first offending feature.

    reason is 'null_feature' when any feature is NULL, else
    'non_finite_feature'; first_feature is the first feature, in vector
    order, that breaks the rule the reason names.
    """
    any_null = reduce(or_, [F.col(f).isNull() for f in features])
    first_null = F.coalesce(*[F.when(F.col(f).isNull(), F.lit(f)) for f in features])
    first_bad = F.coalesce(*[F.when(~is_finite(F.col(f)), F.lit(f)) for f in features])
    return df.where(~usable(features)).select(
        key,
        F.when(any_null, F.lit("null_feature")).otherwise(F.lit("non_finite_feature")).alias("reason"),
        F.when(any_null, first_null).otherwise(first_bad).alias("first_feature"),
    )


def scaler_statistics(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Mean and sample standard deviation per feature, one row per feature.

    One aggregation pass computes every feature's statistics (partial
    aggregation on each task, one tiny final merge).  With a single row the
    deviation is 0; with no rows the job fails rather than returning nothing.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(features):
        aggs.append(F.avg(f).alias(f"m{i}"))
        aggs.append(F.stddev_samp(f).alias(f"s{i}"))
    stats = df.agg(*aggs)
    pairs = ", ".join(f"{i}, '{f}', m{i}, s{i}" for i, f in enumerate(features))
    long = stats.selectExpr("n", f"stack({len(features)}, {pairs}) as (position, feature, mean, std)")
    n = F.col("n")
    return long.select(
        F.col("position").cast("int").alias("position"),
        "feature",
        F.when(n == 0, F.raise_error(F.lit("no usable training rows to fit a scaler"))).otherwise(n).alias("n"),
        F.col("mean").cast("double").alias("mean"),
        F.when(n == 1, F.lit(0.0)).otherwise(F.col("std")).cast("double").alias("std"),
    )


def fit_scaler(df: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
    """Fit the statistics and bring the seven (mean, std) pairs to the driver."""
    rows = sorted(scaler_statistics(df, features).collect(), key=lambda r: r["position"])
    return Scaler(
        tuple(r["feature"] for r in rows),
        tuple(float(r["mean"]) for r in rows),
        tuple(float(r["std"]) for r in rows),
    )


def approx_quantiles(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    probs: Sequence[float] = (0.01, 0.5, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles per feature from one pass of mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per task and merges them,
    so the cost does not grow with a feature's distinct values; each answer
    is an input value whose rank is within n/accuracy of the target.
    """
    aggs = [F.count(F.lit(1)).alias("n")] + [
        F.percentile_approx(f, list(probs), accuracy).alias(f"q{i}") for i, f in enumerate(features)
    ]
    stats = df.agg(*aggs)
    pairs = ", ".join(f"'{f}', q{i}" for i, f in enumerate(features))
    long = stats.selectExpr("n", f"stack({len(features)}, {pairs}) as (feature, q)")
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    return long.select(
        "feature", "n", *[F.col("q").getItem(i).alias(name) for i, name in enumerate(names)]
    )
