"""Access to the stored tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.schema import FEATURES
from verdant.session import read_table
from verdant.sources.models import Model, models_from_tables


def specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens")


def usable_specimens(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ("species",)) -> DataFrame:
    """Specimens whose seven features are all present and finite."""
    from verdant.operators.features import usable_rows

    return usable_rows(specimens(spark, data_dir).select("specimen_id", *extra, *FEATURES))


def given_models(spark: SparkSession, data_dir: str) -> dict[int, Model]:
    """The stored model versions (scaler statistics and centres)."""
    return models_from_tables(
        read_table(spark, data_dir, "model_scalers"), read_table(spark, data_dir, "model_centers")
    )


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")
