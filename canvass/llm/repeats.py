"""Removing every long byte string that occurs more than once in a corpus.

A string of 400 bytes holds 201 strings of 200 bytes. The one with the smallest
hash is its anchor, so equal strings have equal anchors at the same place.
Strings with one anchor form a cell, which is cut into smaller cells by their
distance from it. All strings of a cell share a common core. A cell whose core
occurs nowhere else holds no repeated string; if all cells with one core are
equal, they are repeated as a whole; only the others are cut further.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import stored, whole_text, written

#: Strings in a cell of the middle size.
CELL_WIDTH = 16
#: Size of the bitmap that names the cores to look at: 16 MB, whatever the corpus.
FILTER_BITS = 27
MULTIPLIER = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    steps = [np.full(size, m, np.uint64) for m in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64))]
    for s in steps:
        s[0] = 1
    return tuple(np.multiply.accumulate(s) for s in steps)


def _first_least(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest value, by its upper half, in each run of `width` neighbours."""
    n, size = len(values) - width + 1, 1
    least = values & ~np.uint64(0xFFFFFFFF) | np.arange(len(values), dtype=np.uint64)
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    return (np.minimum(least[:n], least[width - size : width - size + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _repeated_here(content: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which cells of a text to compare with others, one of each content; runs of those that repeat in the text itself."""
    _, chosen, same, times = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
    again = times[same] > 1
    first, last = first[again], last[again]
    gap = np.flatnonzero(first[1:] > last[:-1])
    return chosen, first[np.append(0, gap + 1)] if len(first) else first, last[np.append(gap, -1)] if len(last) else last


class Hashes:
    """Hashes of the byte strings of one text that is at least `length` bytes long."""

    def __init__(self, data: bytes, length: int):
        n = len(data)
        self.length, self.half = length, length // 2
        self.powers, self.inverse = _powers(1 << max(17, n.bit_length()))
        values = BYTE_VALUES[np.frombuffer(data, np.uint8)] * self.powers[:n]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        self.short = self.of(np.arange(n - self.half + 1), self.half)
        self.place = _first_least(self.short, length - self.half + 1)

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Hash of the `size` bytes from each `start`."""
        h = (self.sums[start + size] - self.sums[start]) * self.inverse[start]
        h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ h >> np.uint64(29)

    def cells(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First string of each cell of up to `width` strings, and the one after its last."""
        cell = (self.place - np.arange(len(self.place))) // width
        edges = np.flatnonzero((np.diff(self.place) != 0) | (np.diff(cell) != 0)) + 1
        return np.append(0, edges), np.append(edges, len(cell))

    def core(self, string: np.ndarray, width: int) -> np.ndarray:
        """Hash of what all strings of the cell of each `string` have in common, and of where the anchor is."""
        place = self.place[string]
        if width > self.length - self.half:
            return self.short[place]
        cell = (place - string) // width
        shared = self.of(place - cell * width, self.length - width + 1)
        return (shared ^ cell.astype(np.uint64)) * np.uint64(MULTIPLIER) ^ self.short[place]


def _scan(docs: DataFrame, length: int, schema: str, rows_of: Callable) -> DataFrame:
    """Run `rows_of(hashes)`, which gives columns, over every text of at least `length` bytes; doc_id and mark follow."""
    names = [c.split()[0] for c in schema.split(", ")]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found, origin = [], []
                for i, text in enumerate(part.column(2)):
                    data = text.as_buffer()
                    if data.size >= length:
                        columns = rows_of(Hashes(data, length))
                        found.append([c.view(np.int64) if c.dtype == np.uint64 else c for c in columns])
                        origin.append(np.full(len(columns[0]), i))
                if found:
                    origin = pa.array(np.concatenate(origin))
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(np.concatenate(c)) for c in zip(*found)), part.column(0).take(origin), part.column(1).take(origin)],
                        names=[*names, "doc_id", "mark"],
                    )

    texts = docs.select("doc_id", F.xxhash64(whole_text()).alias("mark"), whole_text().cast("binary").alias("text"))
    return texts.mapInArrow(run, f"{schema}, doc_id {kind}, mark long")


def _filter(cores: DataFrame):
    """A test that holds for all values of `core` given and for few others, as a broadcast bitmap of fixed size."""
    place = F.col("core").bitwiseAND((1 << FILTER_BITS) - 1)
    words = (
        cores.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
    )
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for batch in words.toArrow().to_batches():
        bitmap[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    sent = cores.sparkSession.sparkContext.broadcast(bitmap)

    def holds(values: np.ndarray) -> np.ndarray:
        at = values & np.uint64((1 << FILTER_BITS) - 1)
        return (sent.value.view(np.uint64)[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)

    return holds


def repeated_ranges(docs: DataFrame, length: int = 400) -> DataFrame:
    """Byte ranges `first` to `last` (exclusive) covered by strings of `length` bytes that start anywhere else too.

    Columns doc_id and mark (the hash of the text) say which text; ranges may overlap.
    """
    anchors = _scan(docs, length, "core long", lambda h: [h.short[np.unique(h.place)]])
    again = _filter(stored(anchors.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1")))
    above, ranges = length, None
    for width in (length, CELL_WIDTH, 1):

        def cells(h: Hashes, width=width, above=above, again=again) -> list[np.ndarray]:
            start, end = h.cells(width)
            seen = again(h.core(start, above))
            start, end = start[seen], end[seen]
            size = end - start + h.length - 1
            offset = (h.place[start] - start).astype(np.uint64)
            core, content = h.core(start, width), h.of(start, size) + offset * np.uint64(MULTIPLIER)
            chosen, first, last = _repeated_here(content, start, start + size)
            none = np.zeros(len(first), np.uint64)
            return [
                np.append(core[chosen], none), np.append(content[chosen], none), np.append(start[chosen], first),
                np.append((start + size)[chosen], last), np.arange(len(chosen) + len(first)) >= len(chosen),
            ]

        found = written(_scan(docs, length, "core long, content long, first long, last long, known boolean", cells), "cells")
        known, found = found.where("known").select("doc_id", "mark", "first", "last"), found.where("not known")
        groups = found.groupBy("core").agg(F.count(F.lit(1)).alias("n"), (F.min("content") == F.max("content")).alias("alike"))
        groups = stored(groups.where("n > 1").select("core", "alike"))
        whole = found.join(groups.where("alike"), "core").select("doc_id", "mark", "first", "last").union(known)
        ranges = whole if ranges is None else ranges.union(whole)
        above, again = width, _filter(groups.where("not alike"))
    return ranges


def remove_repeats(docs: DataFrame, length: int = 400, keep_text: bool = False) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, and `kept` (binary) if `keep_text`.

    Removed is each byte that a string of `length` bytes covers which also
    starts anywhere else, in the same text or another; `n_spans` counts the
    runs removed. A null text is an empty one. Other columns are ignored.
    """
    ranges = repeated_ranges(docs, length).groupBy("doc_id", "mark").agg(
        F.collect_list(F.struct("first", "last")).alias("ranges")
    ).select(F.col("doc_id").alias("of"), F.col("mark").alias("of_mark"), "ranges")
    texts = docs.select("doc_id", F.xxhash64(whole_text()).alias("mark"), whole_text().cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = []
                for text, found in zip(part.column(1), part.column(2)):
                    data = np.frombuffer(text.as_buffer(), np.uint8)
                    cover = np.zeros(len(data) + 1, np.int64)
                    if found.is_valid:
                        ends = found.values
                        np.add.at(cover, ends.field(0).to_numpy(), 1)
                        np.add.at(cover, ends.field(1).to_numpy(), -1)
                    gone = np.cumsum(cover)[:-1] > 0
                    kept = data[~gone].tobytes()
                    spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                    rows.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
                columns = [list(c) for c in zip(*rows)]
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
                arrays = [part.column(0), *map(pa.array, columns[: 5 if keep_text else 4])]
                yield pa.RecordBatch.from_arrays(arrays, names=names[: len(arrays)])

    ranges = stored(ranges)
    holds = _filter(ranges.select(F.col("of_mark").alias("core")))

    @F.pandas_udf("boolean")
    def may_repeat(marks: pd.Series) -> pd.Series:
        return pd.Series(holds(marks.to_numpy().view(np.uint64)))

    # Most texts repeat nothing. They are told by their hash and never shuffled.
    whole = texts.where(~may_repeat("mark")).select(
        "doc_id", F.length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"), *[F.col("text").alias("kept")] * keep_text,
    )
    match = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("mark") == F.col("of_mark"))
    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_text
    joined = texts.where(may_repeat("mark")).join(ranges, match, "left").select("doc_id", "text", "ranges")
    return whole.union(joined.mapInArrow(cut, schema))
