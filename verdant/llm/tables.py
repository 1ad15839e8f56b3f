"""Intermediate tables of the text jobs, written where every executor can read them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.session import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks only, never
    the steps that led to the table.
    """
    return _written(df, fresh_dir(df.sparkSession, purpose))


@contextmanager
def stored_meanwhile(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """A stored table whose files are removed at the end of the block, for what only the next steps read."""
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    try:
        yield _written(df, path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    spark: SparkSession = df.sparkSession
    df.write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    # Spark deletes the shuffle files of the steps before once its JVM has collected their plans.
    # Left alone, that can take half an hour, and the files of all steps add up.
    spark.sparkContext._jvm.System.gc()
    return table


def text_or_empty(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
