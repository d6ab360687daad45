"""Token ids in length-delimited binary record files, with an offset index.

A record is framed like this (little-endian):

    8 bytes   length of the payload
    4 bytes   masked CRC-32 of those 8 bytes
    payload   8 bytes document id, then the token ids (2 or 4 bytes each)
    4 bytes   masked CRC-32 of the payload
    1 byte    line feed, added by the text writer

Files are written by Spark's own writer and committer, so a lost executor
leaves no half file and any store that Spark reaches will do.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tokens import encoder

FILE_BYTES = 24 << 20
HEADER, TRAILER = 12, 5
NO_ID = -(1 << 63)
INDEX_SCHEMA = "file string, record long, offset long, length long, doc_id long, before long, n_tokens long, ids_crc32 long"


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted, so that a checksum of data holding checksums stays useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """One record without its line feed; ``ids`` are 32-bit, ``width`` is what the file keeps of each."""
    body = ids if width == 4 else np.frombuffer(ids, dtype="<u4").astype("<u2").tobytes()
    payload = struct.pack("<q", NO_ID if doc_id is None else doc_id) + body
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def records(content: bytes, width: int, at: int = 0) -> Iterator[tuple[int, int, int | None, bytes]]:
    """Offset, length, document id and 32-bit ids of each record from ``at`` on; damage is an error."""
    view = memoryview(content)
    while at < len(content):
        length, check = struct.unpack_from("<QI", content, at)
        end = at + HEADER + length
        payload = bytes(view[at + HEADER:end])
        if check != masked(content[at:at + 8]) or end + TRAILER > len(content) or struct.unpack_from("<I", content, end)[0] != masked(payload):
            raise ValueError(f"damaged record at byte {at}")
        doc_id = struct.unpack_from("<q", payload)[0]
        yield at, end + TRAILER - at, None if doc_id == NO_ID else doc_id, np.frombuffer(payload, dtype=f"<u{width}", offset=8).astype("<u4").tobytes()
        at = end + TRAILER


def _frames(batches: Iterator[pa.RecordBatch], definition: str, width: int) -> Iterator[pa.RecordBatch]:
    words = encoder(definition)
    if len(words.sizes) > 1 << 8 * width:
        raise ValueError(f"ids of this tokenizer need more than {width} bytes")
    for batch in batches:
        for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
            ids = words.encode(part.column(1).to_pylist())
            framed = [frame(d, x + bytes(4), width) for d, x in zip(part.column(0).to_pylist(), ids, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(framed, pa.binary())], ["frame"])


def _entries(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]
    for batch in batches:
        for i in range(batch.num_rows):
            path, rows, before = batch.column(0)[i].as_py(), [], 0
            for k, (at, length, doc_id, ids) in enumerate(records(batch.column(1)[i].as_py(), width)):
                rows.append((path, k, at, length, doc_id, before, len(ids) // 4, zlib.crc32(ids)))
                before += len(ids) // 4
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n == "file" else pa.int64()) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)


def write_records(documents: DataFrame, folder: str, tokenizer: str, width: int = 2, file_bytes: int = FILE_BYTES) -> None:
    """Encode every whole text and write it to ``folder``/data in ascending ``doc_id`` order.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Every document ends with id 0, so a null or empty text is that id alone.
    Rows without a ``doc_id`` come first.  Rows that share one keep a record
    each and may be spread over files.  ``file_bytes`` of text go to one file.
    An empty table leaves no records.  A tokenizer with more ids than ``width``
    bytes can hold is an error.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    size = rows.agg(F.sum(F.octet_length("text") + F.lit(16))).first()[0] or 0
    source = F.spark_partition_id()
    (rows.withColumn("_from", source).repartitionByRange(max(1, -(-size // file_bytes)), "doc_id", "_from")
     .sortWithinPartitions("doc_id", "_from").select("doc_id", "text")
     .mapInArrow(lambda batches: _frames(batches, tokenizer, width), "frame binary")
     .select(F.col("frame").cast("string").alias("value")).write.text(f"{folder}/data"))


def write_index(spark: SparkSession, folder: str, width: int = 2) -> DataFrame:
    """Read all files back, check every record and write the offset index to ``folder``/index.

    ``record`` counts within the file and ``before`` is the file's ids ahead of it.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/data")
    files.select("path", "content").mapInArrow(lambda batches: _entries(batches, width), INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def document_offsets(index: DataFrame) -> DataFrame:
    """Each document with the number of ids in all documents before it, over all files.

    Only one row a file takes part in the running sum.
    """
    totals = index.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    # By number: as text, part-100000 would come before part-10001.
    number = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("long")
    ahead = totals.select("file", (F.sum("ids").over(Window.orderBy(number)) - F.col("ids")).alias("ahead"))
    return index.join(ahead, "file").select(
        "doc_id", (F.col("ahead") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "file", "offset", "length")


def _picked(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, places in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            data = content.as_py()
            found = [next(records(data, width, at)) for at in places]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[2] for x in found], pa.int64()), pa.array([np.frombuffer(x[3], dtype="<u4").astype(np.int64) for x in found], pa.list_(pa.int64()))], ["doc_id", "ids"])


def read_shuffled(spark: SparkSession, folder: str, seed: int, width: int = 2) -> DataFrame:
    """All documents in an order fixed by ``seed``, found through the offset index."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    places = index.groupBy("file").agg(F.sort_array(F.collect_list("offset")).alias("places"))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/data")
    picked = files.join(places, files.path == places.file).select("content", "places")
    return picked.mapInArrow(lambda batches: _picked(batches, width), "doc_id long, ids array<long>").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
