"""Exact duplicates by exchanging compressed fingerprints.

Each partition sends the sorted fingerprints of its texts, Golomb-coded, to
the owners of the fingerprint ranges. An owner answers each sender with a
bitmap of those that other partitions hold too. Only texts marked this way are
shuffled and compared byte by byte; all others are known to be unique.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import small_side, stored, whole_text

#: Runs of ASCII white space that differ from a single space.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
#: Bits beyond log2(rows): a unique text is suspected by chance about once in 2**SPARE_BITS.
SPARE_BITS = 10
FINGERPRINT_BITS = 60
#: Size of the bitmap that tells every task which texts are suspected: 8 MB, whatever the corpus.
FILTER_BITS = 26


def normalised(column: str = "text") -> Column:
    """The whole text with each run of ASCII white space as one space; null is the empty text."""
    return F.regexp_replace(whole_text(column), UNEVEN_SPACE, " ")


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct non-negative integers as Golomb-Rice-coded gaps.

    A byte with the number of remainder bits comes first, then all
    remainders, then all quotients in unary.
    """
    if not len(values):
        return b""
    gaps = np.diff(values, prepend=0)
    k = max(0, int(math.log2(max(1.0, 0.69 * float(values[-1]) / len(values)))))
    remainders = ((gaps[:, None] >> np.arange(k)) & 1).astype(np.uint8)
    ends = np.cumsum((gaps >> k) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 1
    return bytes([k]) + np.packbits(remainders).tobytes() + np.packbits(unary).tobytes()


def golomb_decode(data: bytes, count: int) -> np.ndarray:
    """The `count` integers that golomb_encode wrote."""
    if not count:
        return np.zeros(0, np.int64)
    k, split = data[0], 1 + (count * data[0] + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, split - 1, 1), count=count * k).reshape(count, k)
    remainders = bits.astype(np.int64) @ (1 << np.arange(k, dtype=np.int64))
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, -1, split)))[:count]
    return np.cumsum((np.diff(ends, prepend=-1) - 1 << k) + remainders)


def _suspects(rows: DataFrame, count: int, owner_rows: int) -> DataFrame:
    """Rows whose fingerprint occurs more than once; all copies are among them.

    `rows` has a partition's number in `sender`, and a fingerprint `print`.
    """
    bits = min(FINGERPRINT_BITS, count.bit_length() + SPARE_BITS)
    owners = max(8, -(-count // owner_rows))
    width = -(-(1 << bits) // owners)
    rows = rows.withColumn("print", F.shiftright("print", FINGERPRINT_BITS - bits))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            senders, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for s in np.unique(senders):
                held.setdefault(int(s), []).append(prints[senders == s])
        for s, parts in held.items():
            prints = np.unique(np.concatenate(parts))
            who, first = np.unique(prints // width, return_index=True)
            groups = [g - o * width for o, g in zip(who, np.split(prints, first[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(who, pa.int64()), pa.array([s] * len(who), pa.int64()),
                 pa.array([len(g) for g in groups], pa.int64()), pa.array(map(golomb_encode, groups), pa.binary())],
                names=["owner", "sender", "prints", "coded"],
            )

    def answer(messages: pa.Table) -> pa.Table:
        found = [golomb_decode(c, n) for n, c in zip(messages["prints"].to_pylist(), messages["coded"].to_pylist())]
        values, times = np.unique(np.concatenate(found), return_counts=True)
        shared = values[times > 1]
        bitmaps = [np.packbits(np.isin(f, shared, assume_unique=True)).tobytes() for f in found]
        return pa.table({"sender": messages["sender"], "owner": messages["owner"], "bitmap": pa.array(bitmaps, pa.binary())})

    def mark(own: pa.Table, replies: pa.Table) -> pa.Table:
        prints = own["print"].to_numpy()
        values, place, times = np.unique(prints, return_inverse=True, return_counts=True)
        twice = times > 1
        owner = values // width
        for o, bitmap in zip(replies["owner"].to_pylist(), replies["bitmap"].to_pylist()):
            a, b = np.searchsorted(owner, [o, o + 1])
            twice[a:b] |= np.unpackbits(np.frombuffer(bitmap, np.uint8), count=b - a).astype(bool)
        return own.filter(pa.array(twice[place])).select(["doc_id", "row", "sha"])

    messages = rows.select("sender", "print").mapInArrow(send, "owner long, sender long, prints long, coded binary")
    replies = messages.groupBy("owner").applyInArrow(answer, "sender long, owner long, bitmap binary")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return (
        rows.groupBy("sender").cogroup(replies.groupBy("sender"))
        .applyInArrow(mark, f"doc_id {kind}, row long, sha string")
    )


def _may_be_suspect(suspects: DataFrame) -> Column:
    """True for each text (by its hash `sha`) among the suspects, and for few others.

    The hashes set bits in a bitmap of fixed size. The more distinct texts are
    suspected, the more others pass as well; none that is suspected is missed.
    """
    place = F.conv(F.substring("sha", 17, 15), 16, 10).cast("long") % (1 << FILTER_BITS)
    words = (
        suspects.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toPandas()
    )
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    sent = suspects.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def marked(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((sent.value[at >> 6] >> (at & 63) & 1).astype(bool))

    return marked(place)


def find_copies(docs: DataFrame, owner_rows: int = 1 << 20) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after white space is normalised;
    null is the empty text. Of equal texts the row with the smallest doc_id
    stays (`keep_id`); a null id comes last, and of rows that repeat an id
    just one stays. Other columns are ignored. An empty table gives no rows.
    """
    rows = stored(
        docs.select("doc_id", F.sha2(normalised(), 256).alias("sha"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("sender", F.spark_partition_id().cast("long"))
        .withColumn("print", F.conv(F.substring("sha", 1, FINGERPRINT_BITS // 4), 16, 10).cast("long"))
    )
    suspects = stored(_suspects(rows, rows.count(), owner_rows))
    texts = docs.select(normalised().alias("text")).withColumn("sha", F.sha2("text", 256))
    equal = (
        texts.where(_may_be_suspect(suspects))
        .groupBy("sha", "text").agg(F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1").select("sha", "group_size")
    )
    first = suspects.groupBy("sha").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    )
    groups = small_side(stored(first.join(equal, "sha")), 200_000)
    return rows.join(groups, "sha", "left").select(
        "doc_id",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("first").isNull() | (F.col("first.row") == F.col("row"))).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one row for each distinct text, chosen as in find_copies; all columns stay."""
    copies = stored(find_copies(docs))
    by_id = copies.groupBy("doc_id").agg(
        F.count_if("kept").alias("stay"), F.count_if(~F.col("kept")).alias("go")
    ).where("go > 0")
    by_id = stored(by_id)
    gone = stored(by_id.where("stay = 0").select(F.col("doc_id").alias("gone_id")))
    rest = docs.join(small_side(gone), docs["doc_id"].eqNullSafe(gone["gone_id"]), "left_anti")
    partly = by_id.where("stay > 0").select(F.col("doc_id").alias("partly_id"))
    if partly.isEmpty():
        return rest
    is_partly = docs["doc_id"].eqNullSafe(partly["partly_id"])
    kept = copies.where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_sha"))
    packed = docs.join(partly, is_partly, "left_semi").select(
        "doc_id", F.sha2(normalised(), 256).alias("sha"), F.struct(*docs.columns).alias("whole")
    )
    one_each = packed.join(
        kept, packed["doc_id"].eqNullSafe(kept["kept_id"]) & (F.col("sha") == F.col("kept_sha")), "left_semi"
    ).groupBy("doc_id", "sha").agg(F.first("whole").alias("whole"))
    return rest.join(partly, is_partly, "left_anti").unionByName(one_each.select("whole.*"))
