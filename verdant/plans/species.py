"""One name for every spelling of a species, so that case and spaces no longer split a label in two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.numbers import strip_edges
from verdant.operators.ingest import classify_lines, valid_records
from verdant.plans.feeds import CLASSIFIED_LINES_SQL
from verdant.plans.tables import feed_lines
from verdant.session import read_table

# The first spelling of each species by falling number of specimens, then in byte order.
SPELLINGS_SQL = rf"""WITH {CLASSIFIED_LINES_SQL},
counted AS (
  SELECT species AS spelling, count(*) FILTER (WHERE stored) AS specimens, count(*) FILTER (WHERE NOT stored) AS records
  FROM (SELECT species, true AS stored FROM specimens UNION ALL SELECT species, false FROM records)
  WHERE species IS NOT NULL GROUP BY species
), keyed AS (
  SELECT *, lower(trim(regexp_replace(spelling, '[ \t\r\n\x0B\f]+', ' ', 'g'), ' ')) AS species FROM counted
)
SELECT spelling,
       CASE WHEN species <> '' THEN first_value(spelling) OVER (PARTITION BY species ORDER BY specimens DESC, spelling) END AS name,
       specimens, records
FROM keyed"""


def species_key(spelling: Column) -> Column:
    """The text that all spellings of a species share; NULL for blank ones."""
    return F.nullif(F.lower(F.regexp_replace(strip_edges(spelling), r"[ \t\r\n\x0B\f]+", " ")), F.lit(""))


def name_spellings(specimens: DataFrame, records: DataFrame) -> DataFrame:
    """Map each spelling of ``species`` in both tables to the one that most specimens bear.

    Ties go to the smallest spelling in byte order.  Spellings that only records
    have never name a species that specimens have.  Rows are counted per spelling
    first, so that only spellings are shuffled, however common a species is.
    """
    rows = specimens.select(F.col("species").alias("spelling"), F.lit(1).alias("s"), F.lit(0).alias("r")).unionAll(
        records.select("species", F.lit(0), F.lit(1))
    )
    counted = (
        rows.where(F.col("spelling").isNotNull())
        .groupBy("spelling")
        .agg(F.sum("s").alias("specimens"), F.sum("r").alias("records"))
        .withColumn("_species", species_key(F.col("spelling")))
    )
    best = F.min(F.struct((-F.col("specimens")).alias("order"), "spelling")).getField("spelling")
    names = counted.where(F.col("_species").isNotNull()).groupBy("_species").agg(best.alias("name"))
    return counted.join(names, "_species", "left").select("spelling", "name", "specimens", "records")


def unify_species_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per spelling in the specimens and the valid records of the feeds."""
    records = valid_records(classify_lines(feed_lines(spark, data_dir)), ["line_id"])
    return name_spellings(read_table(spark, data_dir, "specimens"), records)
