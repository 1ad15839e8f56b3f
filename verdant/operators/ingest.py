"""From delivered text lines to typed records: clean, parse, validate, route.

A line is stripped of outer white space, then dropped when it is blank, the
control line or a header.  A kept line is split on every comma (quotes mean
nothing) and is a valid record when it has exactly the record's fields, every
numeric field is a number spelling the format accepts, and every clustering
feature is finite.  Otherwise it is quarantined with the first rule broken:
``field_count``, then ``bad_number``, then ``non_finite_feature``.

Everything is one projection of built-in expressions, so it runs the same in
batch and in Structured Streaming and stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.functions.numbers import is_finite, is_number_text, strip_edges
from verdant.schema import CONTROL_LINES, FEATURES, HEADER_LINE, RECORD_SCHEMA

# Every outcome a delivery can have, in the order rules are applied.
DROP_REASONS = ("blank", "control", "header")
REJECT_REASONS = ("field_count", "bad_number", "non_finite_feature")
OUTCOMES = ("valid", *DROP_REASONS, *REJECT_REASONS)


def clean_lines(
    df: DataFrame,
    value: str = "value",
    header: str = HEADER_LINE,
    control: Sequence[str] = CONTROL_LINES,
) -> DataFrame:
    """Add ``cleaned``, ``drop_reason`` and ``kept``.

    The comparison with the header and control lines is exact, so a header
    carrying a byte-order mark is kept (and later rejected).
    """
    cleaned = strip_edges(F.col(value))
    staged = df.withColumn("cleaned", cleaned)
    c = F.col("cleaned")
    reason = (
        F.when(c == "", F.lit("blank"))
        .when(c.isin(*control), F.lit("control"))
        .when(c == F.lit(header), F.lit("header"))
    )
    return staged.withColumn("drop_reason", reason).withColumn("kept", F.col("drop_reason").isNull())


def _plain_line(schema: T.StructType) -> str:
    """Pattern of a line whose number fields hold only digits, signs, points and exponents."""
    return "^" + ",".join("[^,]*+" if isinstance(f.dataType, T.StringType) else "[0-9.eE+-]*+" for f in schema.fields) + r"\z"


def _numbers(texts: Column, dtype: T.DataType, plain: Column) -> Column:
    """Each text as a number, NULL where it is no accepted spelling.

    Without other characters, just the accepted spellings can be cast, so the
    texts of a ``plain`` line need no check of their own.
    """
    checked = F.transform(texts, lambda x: F.when(is_number_text(x), x.try_cast(dtype)))
    return F.when(plain, texts.try_cast(T.ArrayType(dtype))).otherwise(checked)


def parse_records(
    df: DataFrame,
    schema: T.StructType = RECORD_SCHEMA,
    features: Sequence[str] = FEATURES,
    text: str = "cleaned",
) -> DataFrame:
    """Add ``n_fields``, ``reject_reason`` and one typed column per schema field.

    String fields keep their text exactly; numeric fields hold the nearest
    double to the text when it is an accepted spelling, else NULL.  The typed
    columns are only meaningful where ``reject_reason`` is NULL.
    """
    parts = F.col("_parts")
    staged = df.withColumn("_parts", F.split(F.col(text), ",", -1))
    values = {f.name: F.get(parts, F.lit(i)) for i, f in enumerate(schema.fields)}
    # All fields of a type are read by one expression, however many there are.
    numeric = {f.dataType for f in schema.fields if not isinstance(f.dataType, T.StringType)}
    for dtype in numeric:
        names = [f.name for f in schema.fields if f.dataType == dtype]
        read = _numbers(F.array(*[values[x] for x in names]), dtype, F.col(text).rlike(_plain_line(schema)))
        staged = staged.withColumn(f"_{dtype.typeName()}s", read)
        values |= {x: F.get(F.col(f"_{dtype.typeName()}s"), F.lit(i)) for i, x in enumerate(names)}
    n_fields = F.size(parts).cast("int")
    # Checks of whole arrays keep the generated method small enough for the JVM to compile.
    bad_number = reduce(or_, [F.exists(F.col(f"_{dtype.typeName()}s"), lambda x: x.isNull()) for dtype in numeric], F.lit(False))
    finite = F.forall(F.array(*[values[f] for f in features]), lambda x: F.coalesce(is_finite(x), F.lit(False)))
    reason = (
        F.when(n_fields != len(schema.fields), F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
        .when(~finite, F.lit("non_finite_feature"))
    )
    # A generator makes the record of each line.  Conditions on the record then follow it,
    # where Spark would otherwise copy the whole parsing into each of them.
    fields = [n_fields.alias("n_fields"), *[x.alias(name) for name, x in values.items()], reason.alias("reject_reason")]
    return staged.select(*df.columns, F.explode(F.array(F.struct(*fields))).alias("_record")).select(*df.columns, "_record.*")


def classify_lines(df: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Clean and parse every delivery and add its ``outcome``.

    ``outcome`` is 'valid', a drop reason or a reject reason.  Dropped lines
    are not parsed (their typed columns are NULL).
    """
    cleaned = clean_lines(df)
    parsed = parse_records(cleaned, schema)
    return parsed.withColumn(
        "outcome",
        F.coalesce(F.col("drop_reason"), F.when(F.col("kept"), F.coalesce(F.col("reject_reason"), F.lit("valid")))),
    )


def valid_records(classified: DataFrame, keep: Sequence[str], schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Kept lines that form a valid record: ``keep`` columns then the record fields."""
    return classified.where(F.col("outcome") == "valid").select(*keep, *schema.fieldNames())


def rejected_lines(classified: DataFrame, keep: Sequence[str], value: str = "value") -> DataFrame:
    """Kept lines that are not valid records, with the uncleaned text and the reason."""
    return classified.where(F.col("kept") & F.col("reject_reason").isNotNull()).select(
        *keep, F.col(value), F.col("reject_reason").alias("reason"), "n_fields"
    )
