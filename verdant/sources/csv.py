"""CSV folders with a header, written so they read back unchanged.

Settings that matter for a faithful round trip:

* ``escape='"'`` quotes the way RFC 4180 and pandas do (a quote is doubled);
* leading and trailing white space is kept on write (Spark trims by default);
* NULL is written as an empty unquoted field and the empty string as ``""``;
  on read, ``nullValue`` is set to a character that never forms a whole field
  so the two stay distinct;
* ``multiLine`` reads values that hold a line break;
* doubles are written in Java's shortest round-trip form, and NaN and the
  infinities as ``NaN``/``Infinity``/``-Infinity``, which read back exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Stand-in for "no NULL marker" on read: a lone NUL character.
_NO_NULL_TOKEN = "\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a CSV folder: header, no index column."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", _NO_NULL_TOKEN)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV folder with a header.

    With a schema, columns are bound by that schema.  Without one, types are
    inferred from the text (an extra pass over the files).
    """
    r = _reader(spark)
    if schema is not None:
        return r.schema(schema).csv(path)
    return r.option("inferSchema", True).csv(path)
