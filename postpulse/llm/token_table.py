"""Token ids of a corpus as Parquet files that allow selective reads.

``write_token_table`` stores one row per document, in ascending doc_id order
through the files:

* ``doc_id``, ``part``, ``place``, ``n_tokens``: metadata, delta encoded;
* ``ids``: the document's token ids as a list column, dictionary encoded.

Row groups are small and every page has its bounds in the page index, so a filter
on doc_id reads few pages and a read of the metadata never touches the ids. The
position of a document in the whole corpus is the start of its part plus its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.bpe import documents_as_ids, tokenizer_definition

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
METADATA = ("doc_id", "part", "place", "n_tokens")


def write_token_table(docs: DataFrame, path: str, tokenizer: str = "byte_bpe_50k.json") -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the ids under ``path``.

    Each document ends with id 0; a null or empty text is that id alone. Documents
    with a null doc_id come first, and rows that repeat a doc_id each keep a row.
    An empty table gives a readable table without rows. Other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = documents_as_ids(batch, definition.value)
                sizes = [len(x) // 4 for x in ids]
                ends = [0]
                for n in sizes:
                    ends.append(ends[-1] + n)
                values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids))])
                places = [place + n for n in ends[:-1]]
                place += ends[-1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").cast(pa.int64()),
                        pa.array([part] * batch.num_rows, pa.int32()),
                        pa.array(places, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values),
                    ],
                    names=["doc_id", "part", "place", "n_tokens", "ids"],
                )

    writer = (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, "doc_id long, part int, place long, n_tokens long, ids array<int>")
        .write.option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
    )
    for column in METADATA:
        writer = writer.option(f"parquet.enable.dictionary#{column}", "false")
    writer.parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a token table with ``start``, the number of ids of all documents before.

    The starts of the parts come from the metadata columns alone: one row per file.
    """
    table = spark.read.parquet(path)
    sizes = table.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    return table.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("part_start") + F.col("place")).alias("start"), "n_tokens", "ids"
    )


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the unsigned crc32 of the ids as little-endian unsigned 32-bit integers."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            data, ends = memoryview(lists.values.buffers()[1]).cast("B"), lists.offsets.to_pylist()
            first = lists.values.offset
            sums = [zlib.crc32(data[4 * (first + a) : 4 * (first + b)]) for a, b in zip(ends, ends[1:])]
            columns = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")
