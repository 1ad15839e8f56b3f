"""Rows that the text tests share."""

from __future__ import annotations

from pyspark.sql import types as T

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        # Columns of other meaning whose names the jobs use inside.
        T.StructField("ids", T.StringType()),
        T.StructField("length", T.StringType()),
    ]
)


def documents(spark, texts: dict):
    """A table of documents with extra columns that clash with the jobs' own names."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, text, "x", None) for i, text in rows], DOCUMENTS)
