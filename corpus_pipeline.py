"""Turn a raw corpus into packed training sequences.

Each stage takes the documents that the one before it kept, and the folder with
the tables it needs besides.  All but the last return rows like those of the
``documents`` table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from verdant.llm.decontamination import remove_contaminated
from verdant.llm.packing import pack_pieces, token_pieces
from verdant.llm.secret_scan import redact_secrets
from verdant.llm.simhash import keep_first_of_each_group
from verdant.llm.tables import stored
from verdant.llm.tokenizing import read_tokenizer, tokenizer_file
from verdant.llm.toxicity import fit_classifier, remove_toxic
from verdant.session import read_table


def without_toxic_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier, fitted to the labelled ones, finds toxic."""
    return remove_toxic(docs, fit_classifier(docs, read_table(spark, data_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return keep_first_of_each_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document, with a marker in the place of each credential."""
    return redact_secrets(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, in pieces with their place in a training sequence."""
    return pack_pieces(token_pieces(docs, read_tokenizer(tokenizer_file("byte_bpe_50k.json")), end_id=2))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic_texts),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("secrets", without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read again by the next stage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
