"""Batch reports over stored feed deliveries: cleaning, outcomes, lateness, traffic.

All of them classify each delivery once (one projection) and aggregate with
partial aggregation per task; nothing is collected.  Feed 7 alone sends about
a tenth of all lines, which partial aggregation absorbs: each task pre-sums
its share before the shuffle, so no single reducer sees the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.functions.numbers import NUMBER_PATTERN
from verdant.operators.ingest import classify_lines, clean_lines
from verdant.plans.tables import feed_lines
from verdant.schema import FEATURES, HEADER_LINE, RECORD_FIELDS
from verdant.session import read_table



def clean_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery with its cleaned text and why it is dropped, if it is."""
    return clean_lines(feed_lines(spark, data_dir)).select(
        "line_id", "feed_id", "drain_no", "received_at", "cleaned", "kept", "drop_reason"
    )


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery's identifying columns and its outcome."""
    return classify_lines(feed_lines(spark, data_dir)).select(
        "line_id", "feed_id", "sent_at", "received_at", "drain_no", "outcome"
    )


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and distinct lines per (feed, outcome), with the feed's share.

    The share's denominator is a window over the (feed, outcome) counts,
    which hold at most 7 rows per feed, not over delivery rows.
    """
    per = outcomes(spark, data_dir).groupBy("feed_id", "outcome").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("line_id").alias("lines")
    )
    feeds = read_table(spark, data_dir, "feeds").select("feed_id", "feed_name")
    total = F.sum("deliveries").over(Window.partitionBy("feed_id"))
    # feeds is a fixed registry of producers (one row per feed), broadcast.
    return per.join(F.broadcast(feeds), "feed_id", "left").select(
        "feed_id",
        "feed_name",
        "outcome",
        F.col("deliveries").cast("long").alias("deliveries"),
        F.col("lines").cast("long").alias("lines"),
        (F.col("deliveries") / total).alias("share"),
    )


def delay_seconds() -> F.Column:
    """Seconds from the producer's send time to arrival; null without a send time."""
    # Both are wall-clock times without a zone; no cast to an instant, which would depend on the session's zone.
    return F.expr("CAST(CAST(received_at - sent_at AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double")


def late_line_report(spark: SparkSession, data_dir: str, late_after_s: float = 60.0) -> DataFrame:
    """Per feed: deliveries, timed ones, late ones (over a minute) and the largest delay."""
    rows = feed_lines(spark, data_dir).select("feed_id", "sent_at", "received_at")
    staged = rows.select("feed_id", delay_seconds().alias("delay"))
    agg = staged.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count("delay").alias("timed"),
        F.count_if(F.col("delay") > late_after_s).alias("late"),
        F.max("delay").alias("max_delay_s"),
    )
    return agg.select(
        "feed_id",
        F.col("deliveries").cast("long").alias("deliveries"),
        F.col("timed").cast("long").alias("timed"),
        F.col("late").cast("long").alias("late"),
        F.col("max_delay_s").cast("double").alias("max_delay_s"),
        F.when(F.col("timed") > 0, F.col("late") / F.col("timed")).alias("late_share"),
    )


def feed_health_by_feed(spark: SparkSession, data_dir: str, late_after_s: float = 60.0) -> DataFrame:
    """Per feed over the whole run: volume, valid share, late and repeated deliveries.

    Deliveries are first reduced per (feed, line): copies, valid copies,
    timed and late copies, arrival span.  That level is keyed by line, so the
    busiest feed is spread over every reducer; the second level sums a few
    counters per line into one row per feed.  A repeated delivery is any copy
    of a line after its first.  Every registered feed is listed, silent ones
    with zero deliveries; deliveries from a feed id missing from the registry
    (or with no feed id) keep their own row with no name.
    """
    o = F.col("outcome")
    rows = outcomes(spark, data_dir).select("feed_id", "line_id", "received_at", "outcome", delay_seconds().alias("delay"))
    per_line = rows.groupBy("feed_id", "line_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(o == "valid").alias("valid"),
        F.count("delay").alias("timed"),
        F.count_if(F.col("delay") > late_after_s).alias("late"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
    )
    known = F.col("line_id").isNotNull()
    per_feed = per_line.groupBy("feed_id").agg(
        F.sum("copies").alias("deliveries"),
        F.count("line_id").alias("lines"),
        F.sum(F.when(known, F.col("copies") - 1).otherwise(0)).alias("repeated_deliveries"),
        F.sum("valid").alias("valid_deliveries"),
        F.sum("timed").alias("timed"),
        F.sum("late").alias("late"),
        F.min("first").alias("first_received"),
        F.max("last").alias("last_received"),
    )
    # Both sides hold one row per feed, so this outer join moves only a few rows.
    registry = read_table(spark, data_dir, "feeds").select(F.col("feed_id").alias("_fid"), "feed_name")
    joined = per_feed.join(registry, per_feed["feed_id"] == registry["_fid"], "full")
    counts = ("deliveries", "lines", "repeated_deliveries", "valid_deliveries", "timed", "late")
    zeroed = joined.select(
        F.coalesce("feed_id", "_fid").alias("feed_id"),
        "feed_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        "first_received",
        "last_received",
    )
    return zeroed.select(
        "feed_id",
        "feed_name",
        "deliveries",
        "lines",
        "repeated_deliveries",
        "valid_deliveries",
        F.when(F.col("deliveries") > 0, F.col("valid_deliveries") / F.col("deliveries")).alias("valid_share"),
        "timed",
        "late",
        F.when(F.col("timed") > 0, F.col("late") / F.col("timed")).alias("late_share"),
        "first_received",
        "last_received",
    )


def feed_activity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, valid, rejected and dropped lines per feed and arrival hour."""
    o = F.col("outcome")
    since_hour = F.expr("make_dt_interval(0, 0, minute(received_at), extract(SECOND FROM received_at))")
    rows = outcomes(spark, data_dir).select(
        "feed_id", (F.col("received_at") - since_hour).alias("hour"), "outcome"
    )
    agg = rows.groupBy("feed_id", "hour").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(o == "valid").alias("valid"),
        F.count_if(o.isin("field_count", "bad_number", "non_finite_feature")).alias("rejected"),
        F.count_if(o.isin("blank", "control", "header")).alias("dropped"),
    )
    return agg.select("feed_id", "hour", *[F.col(c).cast("long").alias(c) for c in ("deliveries", "valid", "rejected", "dropped")])


def drain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each drain: deliveries, valid records, distinct feeds, arrival span."""
    agg = outcomes(spark, data_dir).groupBy("drain_no").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("outcome") == "valid").alias("valid"),
        F.count_distinct("feed_id").alias("feeds"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return agg.select(
        "drain_no",
        F.col("deliveries").cast("long").alias("deliveries"),
        F.col("valid").cast("long").alias("valid"),
        F.col("feeds").cast("long").alias("feeds"),
        "first_received",
        "last_received",
        (F.col("valid") == 0).alias("empty"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the stored tables, used to test these jobs.
# ---------------------------------------------------------------------------


def _classified_lines_sql() -> str:
    pattern = NUMBER_PATTERN.replace("\\z", "$")
    pos = {name: i + 1 for i, (name, _) in enumerate(RECORD_FIELDS)}
    numeric = [name for name, t in RECORD_FIELDS if t.typeName() == "double"]
    numbers_ok = " AND ".join(f"regexp_full_match(p[{pos[n]}], '{pattern}')" for n in numeric)
    finite = " AND ".join(f"isfinite(try_cast(p[{pos[f]}] AS DOUBLE))" for f in FEATURES)
    typed = ",\n      ".join(
        f"p[{pos[n]}] AS {n}" if t.typeName() == "string" else f"try_cast(p[{pos[n]}] AS DOUBLE) AS {n}"
        for n, t in RECORD_FIELDS
    )
    return rf"""
cleaned AS (
  SELECT *, regexp_replace(value, '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g') AS cleaned FROM feed_lines
),
marked AS (
  SELECT *, CASE WHEN cleaned = '' THEN 'blank' WHEN cleaned = '/exit' THEN 'control'
                 WHEN cleaned = '{HEADER_LINE}' THEN 'header' END AS drop_reason,
         string_split(cleaned, ',') AS p
  FROM cleaned
),
checked AS (
  SELECT *, CAST(len(p) AS INTEGER) AS n_fields,
         CASE WHEN drop_reason IS NOT NULL THEN NULL
              WHEN len(p) <> {len(RECORD_FIELDS)} THEN 'field_count'
              WHEN NOT ({numbers_ok}) THEN 'bad_number'
              WHEN NOT ({finite}) THEN 'non_finite_feature' END AS reject_reason
  FROM marked
),
classified AS (
  SELECT *, coalesce(drop_reason, reject_reason, 'valid') AS outcome FROM checked
),
records AS (
  SELECT line_id, feed_id, drain_no,
      {typed}
  FROM classified WHERE outcome = 'valid'
)"""


CLASSIFIED_LINES_SQL = _classified_lines_sql()

CLEANED_LINES_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT line_id, feed_id, drain_no, received_at, cleaned, drop_reason IS NULL AS kept, drop_reason FROM classified"""

VALID_RECORDS_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT * FROM records"""

REJECTED_LINES_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT line_id, feed_id, drain_no, value, reject_reason AS reason, n_fields FROM classified WHERE reject_reason IS NOT NULL"""

OUTCOMES_PER_FEED_SQL = f"""WITH {CLASSIFIED_LINES_SQL},
per AS (SELECT feed_id, outcome, count(*) AS deliveries, count(DISTINCT line_id) AS lines FROM classified GROUP BY 1, 2)
SELECT per.feed_id, f.feed_name, outcome, deliveries, lines,
       deliveries / sum(deliveries) OVER (PARTITION BY per.feed_id) AS share
FROM per LEFT JOIN feeds f ON f.feed_id = per.feed_id"""

OUTCOMES_PER_DRAIN_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT drain_no, outcome, count(*) AS deliveries FROM classified GROUP BY 1, 2"""

LATE_DELIVERIES_SQL = """WITH d AS (
  SELECT feed_id, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay FROM feed_lines
)
SELECT feed_id, count(*) AS deliveries, count(delay) AS timed, count(*) FILTER (WHERE delay > 60) AS late,
       CAST(max(delay) AS DOUBLE) AS max_delay_s,
       CASE WHEN count(delay) > 0 THEN (count(*) FILTER (WHERE delay > 60)) / count(delay) END AS late_share
FROM d GROUP BY feed_id"""

FEED_HEALTH_SQL = f"""WITH {CLASSIFIED_LINES_SQL},
per_line AS (
  SELECT feed_id, line_id, count(*) AS copies, count(*) FILTER (WHERE outcome = 'valid') AS valid,
         count(received_at - sent_at) AS timed,
         count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 > 60) AS late,
         min(received_at) AS first, max(received_at) AS last
  FROM classified GROUP BY feed_id, line_id
),
per_feed AS (
  SELECT feed_id, sum(copies) AS deliveries, count(line_id) AS lines,
         sum(CASE WHEN line_id IS NOT NULL THEN copies - 1 ELSE 0 END) AS repeated_deliveries,
         sum(valid) AS valid_deliveries, sum(timed) AS timed, sum(late) AS late,
         min(first) AS first_received, max(last) AS last_received
  FROM per_line GROUP BY feed_id
),
joined AS (
  SELECT coalesce(p.feed_id, f.feed_id) AS feed_id, f.feed_name,
         CAST(coalesce(deliveries, 0) AS BIGINT) AS deliveries, CAST(coalesce(lines, 0) AS BIGINT) AS lines,
         CAST(coalesce(repeated_deliveries, 0) AS BIGINT) AS repeated_deliveries,
         CAST(coalesce(valid_deliveries, 0) AS BIGINT) AS valid_deliveries,
         CAST(coalesce(timed, 0) AS BIGINT) AS timed, CAST(coalesce(late, 0) AS BIGINT) AS late,
         first_received, last_received
  FROM per_feed p FULL JOIN feeds f ON p.feed_id = f.feed_id
)
SELECT feed_id, feed_name, deliveries, lines, repeated_deliveries, valid_deliveries,
       CASE WHEN deliveries > 0 THEN valid_deliveries / deliveries END AS valid_share,
       timed, late, CASE WHEN timed > 0 THEN late / timed END AS late_share, first_received, last_received
FROM joined"""

HOURLY_TRAFFIC_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT feed_id, date_trunc('hour', received_at) AS hour, count(*) AS deliveries,
       count(*) FILTER (WHERE outcome = 'valid') AS valid,
       count(*) FILTER (WHERE outcome IN ('field_count', 'bad_number', 'non_finite_feature')) AS rejected,
       count(*) FILTER (WHERE outcome IN ('blank', 'control', 'header')) AS dropped
FROM classified GROUP BY 1, 2"""

DRAIN_SIZES_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT drain_no, count(*) AS deliveries, count(*) FILTER (WHERE outcome = 'valid') AS valid,
       count(DISTINCT feed_id) AS feeds, min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) FILTER (WHERE outcome = 'valid') = 0 AS empty
FROM classified GROUP BY drain_no"""

FIRST_DELIVERIES_SQL = """SELECT line_id, feed_id, sent_at, received_at, drain_no, value, deliveries FROM (
  SELECT *, count(*) OVER (PARTITION BY line_id) AS deliveries,
         row_number() OVER (PARTITION BY line_id ORDER BY received_at) AS rn
  FROM feed_lines) WHERE rn = 1"""

ALL_DELIVERIES_SQL = "SELECT line_id, feed_id, sent_at, received_at, drain_no, value FROM feed_lines"
