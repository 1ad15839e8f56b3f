"""Token files: frequency-ranked ids in a byte-aligned variable-length code.

A folder of token files holds two Parquet tables.

* ``ranks``: every id that occurs, with its rank by frequency over the corpus.
* ``documents``: one row per document in ascending ``doc_id`` order.  Each rank
  takes one to four bytes in ``data``.  The lengths stand apart in ``control``,
  two bits for each rank and four ranks to a byte, so a reader finds all bytes
  of a text with one table lookup per control byte instead of a loop over bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.llm.tables import stored
from verdant.llm.tokenizing import read_tokenizer, token_ids, tokenizer_file
from verdant.session import fresh_dir, read_table

# For each control byte and each of the 16 bytes of four integers: whether the byte is stored.
_STORED = (((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3)[:, :, None] >= np.arange(4)).reshape(256, 16)


def pack_integers(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit integers."""
    padded = np.zeros(-(-len(values) // 4) * 4, dtype="<u4")
    padded[: len(values)] = values
    extra = ((padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)).reshape(-1, 4)
    control = (extra << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = padded.view(np.uint8)[_STORED[control].ravel()]
    return control.tobytes(), data[: len(data) - (len(padded) - len(values))].tobytes()


def unpack_integers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` integers that ``pack_integers`` turned into these bytes."""
    kept = _STORED[np.frombuffer(control, dtype=np.uint8)].ravel()
    kept[4 * count :] = False
    out = np.zeros(len(kept), dtype=np.uint8)
    out[kept] = np.frombuffer(data, dtype=np.uint8)
    return out.view("<u4")[:count]


def _id_counts(tokens: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                found = np.bincount(np.frombuffer(ids.as_buffer(), dtype="<u4"), minlength=len(total))
                found[: len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` and write token files to the new folder ``path``.

    Null texts count as empty, so such a document holds the end id alone.
    Repeated rows are written as often as they occur; an empty table gives
    files without rows.  The ranks are as many as the tokenizer has ids, which
    bounds what the driver holds.
    """
    spark = docs.sparkSession
    tokens = stored(token_ids(docs, tokenizer, end_id), "token-ids")
    by_rank = [row["id"] for row in _id_counts(tokens).orderBy(F.desc("n"), "id").collect()]
    spark.createDataFrame(
        pa.table({"rank": pa.array(range(len(by_rank)), pa.int64()), "id": pa.array(by_rank, pa.int64())})
    ).coalesce(1).write.parquet(f"{path}/ranks")
    ranks = np.zeros(max(by_rank, default=0) + 1, dtype="<u4")
    ranks[by_rank] = np.arange(len(by_rank))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(x.as_buffer(), dtype="<u4") for x in batch.column("ids")]
            coded = [pack_integers(ranks[ids]) for ids in texts]
            columns = [
                batch.column("doc_id"),
                pa.array([len(ids) for ids in texts], pa.int64()),
                pa.array([x[0] for x in coded], pa.binary()),
                pa.array([x[1] for x in coded], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "control", "data"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    (
        tokens.mapInArrow(encode, f"doc_id {kind}, n_tokens long, control binary, data binary")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "n_tokens", "data")
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("position"))
        .write.parquet(f"{path}/documents")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The ids in a folder of token files: ``doc_id``, ``position``, ``n_tokens``, ``ids`` (unsigned 32-bit)."""
    rows = spark.read.parquet(f"{path}/ranks").collect()
    by_rank = np.zeros(len(rows), dtype="<u4")
    by_rank[[row["rank"] for row in rows]] = [row["id"] for row in rows]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = zip(*(batch.column(x).to_pylist() for x in ("control", "data", "n_tokens")))
            ids = pa.array([by_rank[unpack_integers(*x)].tobytes() for x in fields], pa.binary())
            kept = [batch.column(x) for x in ("doc_id", "position", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*kept, ids], ["doc_id", "position", "n_tokens", "ids"])

    files = spark.read.parquet(f"{path}/documents").drop("part")
    kind = files.schema["doc_id"].dataType.simpleString()
    return files.mapInArrow(decode, f"doc_id {kind}, position long, n_tokens long, ids binary")


def document_starts(spark: SparkSession, path: str) -> DataFrame:
    """``position`` and ``start`` of each document: how many ids the files hold before it.

    Sums run within a file; the totals of the files before it, one number per
    file, come on top.
    """
    slim = spark.read.parquet(f"{path}/documents").select("part", "position", "n_tokens")
    totals = slim.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    before = Window.partitionBy("part").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return (
        slim.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
        .join(bases, "part")
        .select("position", (F.col("base") + F.col("before")).alias("start"))
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return place, length and checksum of each document."""
    path = fresh_dir(spark, "token-files")
    tokenizer = read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer, end_id=0)
    digests = read_token_files(spark, path).select("doc_id", "position", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return digests.join(document_starts(spark, path), "position").select("doc_id", "start", "n_tokens", "ids_crc32")
