"""Record layout shared by batch and streaming code."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 fields of one measurement record, in the order a feed sends them.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("species", T.StringType()),
    ("elevation", T.DoubleType()),
    ("soil_type", T.StringType()),
    ("sepal_length", T.DoubleType()),
    ("sepal_width", T.DoubleType()),
    ("petal_length", T.DoubleType()),
    ("petal_width", T.DoubleType()),
    ("sepal_area", T.DoubleType()),
    ("petal_area", T.DoubleType()),
    ("sepal_aspect_ratio", T.DoubleType()),
    ("petal_aspect_ratio", T.DoubleType()),
    ("sepal_to_petal_length_ratio", T.DoubleType()),
    ("sepal_to_petal_width_ratio", T.DoubleType()),
    ("sepal_petal_length_diff", T.DoubleType()),
    ("sepal_petal_width_diff", T.DoubleType()),
    ("petal_curvature_mm", T.DoubleType()),
    ("petal_texture_trichomes_per_mm2", T.DoubleType()),
    ("leaf_area_cm2", T.DoubleType()),
    ("sepal_area_sqrt", T.DoubleType()),
    ("petal_area_sqrt", T.DoubleType()),
    ("area_ratios", T.DoubleType()),
]

RECORD_COLUMNS: list[str] = [name for name, _ in RECORD_FIELDS]

NUMERIC_COLUMNS: list[str] = [
    name for name, dtype in RECORD_FIELDS if isinstance(dtype, T.DoubleType)
]

# The seven clustering features, in feature-vector order.
FEATURES: list[str] = [
    "leaf_area_cm2",
    "petal_area",
    "petal_curvature_mm",
    "petal_length",
    "petal_width",
    "sepal_length",
    "sepal_width",
]

LABEL = "species"

# A header line is the record column names joined by single commas.
HEADER_LINE: str = ",".join(RECORD_COLUMNS)

# The control line a producer sends before it disconnects.
CONTROL_LINES: tuple[str, ...] = ("/exit",)

RECORD_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in RECORD_FIELDS]
)

SPECIMEN_SCHEMA = T.StructType(
    [T.StructField("specimen_id", T.LongType(), True)] + list(RECORD_SCHEMA.fields)
)

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("feed_id", T.IntegerType(), True),
        T.StructField("sent_at", T.TimestampNTZType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("drain_no", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)
