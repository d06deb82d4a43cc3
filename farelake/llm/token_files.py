"""Token ids of a corpus in Parquet list columns, and reads of only what a consumer needs.

A file set holds the documents in ascending ``doc_id`` order, one row each:
``doc_id``, ``n_tokens``, ``start_in_file`` and ``ids``.  Ids are dictionary
encoded, the ascending integers delta encoded; row groups are small enough to
skip and every page carries its value range, so a read of some documents or of
the counts alone touches little else.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.encoding import encoder

_SCHEMA = "doc_id long, n_tokens long, start_in_file long, ids array<int>"
_WRITER = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_file": "false",
    "parquet.dictionary.page.size": str(4 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "1000",
}


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text and write the file set to ``path``.

    ``end_id`` closes each document, so a null or empty text has that one id.
    Ids must fit a signed 32-bit integer.  Other columns are ignored.
    """

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, written = encoder(tokenizer).encode, end_id.to_bytes(4, "little"), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [encode(text) + end for text in part.column("text").to_pylist()]
                ends = [0]
                for one in ids:
                    ends.append(ends[-1] + len(one) // 4)
                values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids))])
                counts = [after - before for before, after in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").cast(pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array([written + before for before in ends[:-1]], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values),
                    ],
                    ["doc_id", "n_tokens", "start_in_file", "ids"],
                )
                written += ends[-1]

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encoded, _SCHEMA).write.options(**_WRITER).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The file set with each document's ``start``: the number of ids of all documents before it."""
    rows = spark.read.schema(_SCHEMA).parquet(path).withColumn("_file", F.col("_metadata.file_name"))
    files = rows.groupBy("_file").agg(F.sum("n_tokens").alias("_tokens"), F.min("doc_id").alias("_first"))
    in_order = Window.orderBy("_first", "_file")  # one row per file
    # one small row per file, so sending them to every executor spares a shuffle of all ids
    before = files.select("_file", (F.sum("_tokens").over(in_order) - F.col("_tokens")).alias("_before"))
    return rows.join(F.broadcast(before), "_file").select(
        "doc_id", (F.col("_before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids"
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with the crc32 of each document's ids as little-endian 32-bit integers instead of the ids."""

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values = memoryview(ids.values.buffers()[1]).cast("B")
            first = 4 * ids.values.offset
            ends = ids.offsets.to_pylist()
            sums = [zlib.crc32(values[first + 4 * a : first + 4 * b]) for a, b in zip(ends, ends[1:])]
            kept = [batch.column(name) for name in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        summed, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
