"""Reports on producers' sessions: which numbered lines never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.session import read_table

# Numbers of one session that are put in order together.  A session can hold a
# large share of all lines, so it is cut at multiples of this number.
BLOCK_NUMBERS = 100_000

# Every expected number of every session, and the unbroken runs of those that did not arrive.
UNARRIVED_NUMBERS_SQL = """
WITH arrived AS (
  SELECT n.session_id, n.seq_no, min(l.received_at) AS received_at
  FROM line_numbers n JOIN feed_lines l USING (line_id) GROUP BY ALL
), last AS (
  SELECT s.session_id, s.feed_id,
         greatest(coalesce(s.lines_sent, 0), coalesce((SELECT max(seq_no) FROM arrived a WHERE a.session_id = s.session_id), 0)) AS n
  FROM feed_sessions s
), expected AS (
  SELECT session_id, feed_id, unnest(generate_series(1, n)) AS seq_no FROM last
), missing AS (
  SELECT session_id, feed_id, seq_no, seq_no - row_number() OVER (PARTITION BY session_id ORDER BY seq_no) AS run
  FROM expected ANTI JOIN arrived USING (session_id, seq_no)
), gaps AS (
  SELECT session_id, feed_id, min(seq_no) AS first_missing, max(seq_no) AS last_missing, count(*) AS missing
  FROM missing GROUP BY session_id, feed_id, run
)
SELECT g.*, b.received_at AS received_before, a.received_at AS received_after
FROM gaps g
LEFT JOIN arrived b ON b.session_id = g.session_id AND b.seq_no = g.first_missing - 1
LEFT JOIN arrived a ON a.session_id = g.session_id AND a.seq_no = g.last_missing + 1
"""


def number_gaps(arrived: DataFrame, sessions: DataFrame, block_numbers: int = BLOCK_NUMBERS) -> DataFrame:
    """Runs of numbers from 1 on that are missing from ``arrived``, one row each.

    ``arrived`` has one row per ``session_id`` and ``seq_no`` with its
    ``received_at``; ``sessions`` one per ``session_id`` with ``feed_id`` and
    ``lines_sent``, the last number if known.

    A gap lies between two neighbouring numbers, so only numbers that arrived
    are looked at.  Neighbours are found within blocks of numbers, then between
    the edges of neighbouring blocks, so no task sorts a whole session.
    """
    at = F.struct("seq_no", "received_at")
    blocks = arrived.withColumn("block", F.floor(F.col("seq_no") / block_numbers))
    in_block = Window.partitionBy("session_id", "block").orderBy("seq_no")
    inside = blocks.select("session_id", at.alias("before"), F.lead(at).over(in_block).alias("after")).where("after IS NOT NULL")
    edges = blocks.groupBy("session_id", "block").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    # Number 0 stands before the first line of each session, also of one without lines.
    start = F.struct(F.lit(0).cast("long").alias("seq_no"), F.lit(None).cast("timestamp_ntz").alias("received_at"))
    edges = edges.unionByName(sessions.select("session_id", F.lit(-1).cast("long").alias("block"), start.alias("first"), start.alias("last")))
    between = edges.select(
        "session_id",
        F.col("last").alias("before"),
        F.lead("first").over(Window.partitionBy("session_id").orderBy("block")).alias("after"),
    )
    first = F.col("before.seq_no") + 1
    last = F.coalesce(F.col("after.seq_no") - 1, F.col("lines_sent"))
    return (
        inside.unionByName(between)
        .where("after IS NULL OR after.seq_no > before.seq_no + 1")
        .join(sessions.select("session_id", "feed_id", "lines_sent"), "session_id")
        .where(last >= first)
        .select(
            "session_id",
            "feed_id",
            first.alias("first_missing"),
            last.alias("last_missing"),
            (last - first + 1).alias("missing"),
            F.col("before.received_at").alias("received_before"),
            F.col("after.received_at").alias("received_after"),
        )
    )


def lost_line_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that producers sent but that never arrived, as gaps in the numbers of each session."""
    received = read_table(spark, data_dir, "feed_lines").groupBy("line_id").agg(F.min("received_at").alias("received_at"))
    arrived = (
        read_table(spark, data_dir, "line_numbers")
        .join(received, "line_id")
        .groupBy("session_id", "seq_no")
        .agg(F.min("received_at").alias("received_at"))
    )
    return number_gaps(arrived, read_table(spark, data_dir, "feed_sessions"))
