"""Token ids in binary record files, with an index for reading documents in any order.

A record is one document:

    8 bytes   length of the payload, little-endian unsigned
    4 bytes   masked CRC-32 of those 8 bytes
    n bytes   payload
    4 bytes   masked CRC-32 of the payload
    1 byte    line feed, which ends the record

The payload is the number of bytes of a token id (1 byte, 2 or 4), whether the
document has an id (1 byte), the document id (8 bytes, signed), and the token
ids. Spark writes the files, so any file system it knows can hold them.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.llm.common import small_side, whole_text
from canvass.llm.token_ids import encoder, portions

#: Records are handed to Spark in portions; so many of them make a file.
PORTIONS_PER_FILE = 32
HEAD = struct.Struct("<QI")
NAMED = struct.Struct("<BBq")


def masked(data: bytes) -> int:
    """CRC-32 rotated and shifted, so that a checksum stored among the data does not look like one of the data."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record without its final line feed."""
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    payload = NAMED.pack(width, doc_id is not None, doc_id or 0) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked(length)) + payload + struct.pack("<I", masked(payload))


def unframe(data: memoryview, offset: int) -> tuple[int | None, np.ndarray, int]:
    """Document id, token ids and the offset of the next record; a damaged record raises ValueError."""
    length, check = HEAD.unpack_from(data, offset)
    begin = offset + HEAD.size
    payload = data[begin : begin + length]
    if masked(data[offset : offset + 8]) != check or masked(payload) != int.from_bytes(data[begin + length : begin + length + 4], "little"):
        raise ValueError(f"damaged record at byte {offset}")
    width, named, doc_id = NAMED.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=NAMED.size).astype("<u4")
    return doc_id if named else None, ids, begin + length + 5


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, file_bytes: int = 32 << 20) -> None:
    """Write every document's token ids and `end_id` to new files in `folder`/records, in ascending doc_id order.

    A null text is an empty one; rows with a null id come first. The index
    (doc_id, file, offset, bytes, first_token, n_tokens, ids_crc32) goes to
    `folder`/index. It is made from the files, so it exists only if they are sound.
    Files have about `file_bytes` bytes at most, or one record.
    """
    portion_bytes = file_bytes // PORTIONS_PER_FILE

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.uint32(end_id)
        encode = encoder(tokenizer).encode
        held, size = [], 0
        for batch in batches:
            for part in portions(batch):
                for doc_id, ids in zip(part.column(0).to_pylist(), encode(part.column(1))):
                    held.append(frame(doc_id, np.append(ids, end)))
                    size += len(held[-1])
                    if size >= portion_bytes:
                        yield joined(held)
                        held, size = [], 0
        if held:
            yield joined(held)

    def joined(framed: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([b"\n".join(framed)], pa.binary())], names=["record"])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).orderBy("doc_id")
    (
        ordered.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value"))
        .write.option("maxRecordsPerFile", PORTIONS_PER_FILE).text(f"{folder}/records")
    )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                data, offset, first, rows = memoryview(content.as_buffer()), 0, 0, []
                while offset < len(data):
                    doc_id, ids, after = unframe(data, offset)
                    rows.append((doc_id, offset, after - offset, first, len(ids), zlib.crc32(ids.tobytes())))
                    offset, first = after, first + len(ids)
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                columns.insert(1, pa.array([file.as_py()] * len(rows), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=INDEX_COLUMNS)

    files(docs.sparkSession, folder).mapInArrow(index, ", ".join(f"{c} {'string' if c == 'file' else 'long'}" for c in INDEX_COLUMNS)).write.parquet(f"{folder}/index")


INDEX_COLUMNS = ["doc_id", "file", "offset", "bytes", "first_token", "n_tokens", "ids_crc32"]


def files(spark: SparkSession, folder: str) -> DataFrame:
    """Path and content of each record file."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/records")
    return found.where("length > 0").select("path", "content")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index, with `start`: the number of token ids in all records before this one."""
    index = spark.read.parquet(f"{folder}/index")
    sizes = index.groupBy(F.col("file").alias("of")).agg(F.sum("n_tokens").alias("tokens"))
    # Spark numbers files by task, then within the task; as text, longer numbers would sort first.
    number = lambda name: F.regexp_extract("of", rf".*{name}(\d+)", 1).cast("long")
    earlier = Window.orderBy(number("/part-"), number("-c")).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("of", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return index.join(small_side(before), F.col("file") == F.col("of")).drop("of").withColumn(
        "start", F.col("before") + F.col("first_token")
    ).drop("before")


def read_records(spark: SparkSession, folder: str, wanted: DataFrame | None = None) -> DataFrame:
    """doc_id, file, offset and token ids of the records that the index rows `wanted` name, or of all.

    Only files with wanted records are read, each once and whole; records
    between the wanted ones are not decoded.
    """
    wanted = spark.read.parquet(f"{folder}/index") if wanted is None else wanted
    places = wanted.groupBy("file").agg(F.collect_list("offset").alias("offsets"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content, offsets in zip(*batch.columns):
                data = memoryview(content.as_buffer())
                found = [(*unframe(data, o)[:2], o) for o in offsets.as_py()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d for d, _, _ in found], pa.int64()), pa.array([file.as_py()] * len(found), pa.string()),
                     pa.array([o for _, _, o in found], pa.int64()), pa.array([i.astype(np.int64) for _, i, _ in found], pa.list_(pa.int64()))],
                    names=["doc_id", "file", "offset", "ids"],
                )

    content = files(spark, folder)
    return content.join(places, content["path"] == places["file"]).select("path", "content", "offsets").mapInArrow(
        fetch, "doc_id long, file string, offset long, ids array<long>"
    )
