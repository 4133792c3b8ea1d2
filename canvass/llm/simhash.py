"""Near duplicates by SimHash fingerprints and multi-index hashing.

A 64-bit fingerprint is cut into segments. If two fingerprints differ in few
bits, then in at least one segment they differ in at most as many bits as that
segment's radius. So each fingerprint is filed under its segment values, looked
up under all values within the radius, and compared in full with what is there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import free_name, small_side, stored, whole_text
from canvass.llm.components import connected_components

#: The bits of every byte value, least significant first.
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
#: A bucket with more rows than this is compared in square blocks, spread over the cluster.
BUCKET_ROWS = 8192
PAIRS_AT_ONCE = 2_000_000


def simhash(text: str, words: int) -> int:
    """Signed 64-bit SimHash of a whole text over its shingles of `words` words; 0 for a text without words."""
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    last = min(words, len(tokens)) - 1
    starts = (ends - lengths)[: len(tokens) - last].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[last:].tolist())], dtype="<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int) -> Column:
    """SimHash of a text column; A-Z count as a-z, and ASCII white space separates words."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return hashed(text)


def segments(distance: int) -> list[tuple[int, int, int]]:
    """(first bit, width, radius) of segments that catch every pair within `distance` bits.

    The radii plus one sum to distance + 1 (at least 2). A segment of radius 1 is wider,
    as it is looked up under more values.
    """
    radii = [1] * ((distance + 1) // 2) + [0] * ((distance + 1) % 2) if distance > 1 else [0, 0]
    extra = [4 * r for r in radii]
    base = (64 - sum(extra)) / len(radii)
    edges = np.round(np.cumsum([0] + [base + e for e in extra])).astype(int).tolist()
    return [(a, b - a, r) for a, b, r in zip(edges, edges[1:], radii)]


def _keys(distance: int) -> Column:
    """Array of (key, filed): the buckets in which a fingerprint `print` is filed or looked up.

    Of two values that differ in one bit, the one with a 0 there looks up the other.
    """
    return F.concat(*[_segment_keys(i, *segment) for i, segment in enumerate(segments(distance))])


def _segment_keys(number: int, first: int, width: int, radius: int) -> Column:
    value = F.shiftrightunsigned("print", first).bitwiseAND((1 << width) - 1)

    def entry(v: Column, filed: bool) -> Column:
        return F.struct((v * 64 + number).alias("key"), F.lit(filed).alias("filed"))

    own = F.array(entry(value, True))
    if not radius:
        return own
    zeros = F.filter(F.array(*[F.lit(1 << b) for b in range(width)]), lambda bit: value.bitwiseAND(bit) == 0)
    return F.concat(own, F.transform(zeros, lambda bit: entry(value + bit, False)))


def _bits(x: np.ndarray) -> np.ndarray:
    """Number of ones in 64-bit integers of either sign."""
    return np.bitwise_count(x.view(np.uint64))


def _links(prints: np.ndarray, filed: np.ndarray, distance: int) -> np.ndarray:
    """Links (two columns) that join the same fingerprints as all pairs within `distance` bits do.

    Every pair with a filed member is compared; each fingerprint then names
    the smallest one it reaches through these pairs.
    """
    order = np.argsort(~filed, kind="stable")
    prints, table = prints[order], int(filed.sum())
    root = np.arange(len(prints))
    step = max(1, PAIRS_AT_ONCE // max(1, len(prints)))
    pairs = []
    for i in range(0, table, step):
        near = _bits(prints[i : min(i + step, table), None] ^ prints) <= distance
        a, b = np.nonzero(near)
        a += i
        pairs.append(np.column_stack([a, b])[a < b])
        if sum(map(len, pairs)) > PAIRS_AT_ONCE or i + step >= table:
            at = np.concatenate([*pairs, np.column_stack([root, np.arange(len(root))])])
            while True:
                low = np.minimum(root[at[:, 0]], root[at[:, 1]])
                new = root.copy()
                np.minimum.at(new, at[:, 0], low)
                np.minimum.at(new, at[:, 1], low)
                new = new[new]
                if (new == root).all():
                    break
                root = new
            pairs = []
    linked = np.flatnonzero(root != np.arange(len(root)))
    return np.column_stack([prints[root[linked]], prints[linked]])


def _match(distance: int, most: int | None):
    """A function for mapInArrow over rows (key, print, filed) sorted by key.

    It yields links (a, b). The rows of a bucket of more than `most` rows are
    handed on as (key, print, filed) instead, and never held together.
    """
    names = ["a", "b", "key", "filed"]

    def out(links: np.ndarray) -> pa.RecordBatch:
        n = len(links)
        return pa.RecordBatch.from_arrays(
            [pa.array(links[:, 0], pa.int64()), pa.array(links[:, 1], pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.bool_())],
            names=names,
        )

    def over(key: np.ndarray, prints: np.ndarray, filed: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(prints), pa.nulls(len(prints), pa.int64()), pa.array(key), pa.array(filed)], names=names
        )

    def small_groups(prints: np.ndarray, filed: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Links of buckets of a few rows, all at once: each row with those up to `gap` places on."""
        group = np.repeat(np.arange(len(sizes)), sizes)
        found = []
        for gap in range(1, int(sizes.max(initial=1))):
            same = (group[gap:] == group[:-gap]) & (filed[gap:] | filed[:-gap])
            a, b = prints[:-gap][same], prints[gap:][same]
            near = (_bits(a ^ b) <= distance) & (a != b)
            found.append(np.column_stack([a[near], b[near]]))
        return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)]
        passing = None
        for batch in _with_end(batches):
            if batch is not None:
                new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
                if passing is not None:
                    n = int(np.searchsorted(new[0], passing, "right"))
                    if n:
                        yield over(*[x[:n] for x in new])
                    if n == len(new[0]):
                        continue
                    new, passing = [x[n:] for x in new], None
                held = [np.concatenate([h, x]) for h, x in zip(held, new)]
            key = held[0]
            if not len(key):
                continue
            tail = len(key) if batch is None else int(np.searchsorted(key, key[-1]))
            if most and len(key) - tail > most:
                yield over(*[x[tail:] for x in held])
                passing, rest = int(key[-1]), [x[:0] for x in held]
            else:
                rest = [x[tail:] for x in held]
            key, prints, filed = (x[:tail] for x in held)
            held = rest
            if not tail:
                continue
            starts = np.flatnonzero(np.diff(key, prepend=key[0] - 1))
            sizes = np.diff(starts, append=tail)
            useful = (sizes > 1) & (np.add.reduceat(filed.astype(np.int64), starts) > 0)
            few = useful & (sizes <= 32)
            take = np.repeat(few, sizes)
            links = small_groups(prints[take], filed[take], starts[few], sizes[few])
            if len(links):
                yield out(links)
            for s, n in zip(starts[useful & ~few].tolist(), sizes[useful & ~few].tolist()):
                if most and n > most:
                    yield over(key[s : s + n], prints[s : s + n], filed[s : s + n])
                elif len(links := _links(prints[s : s + n], filed[s : s + n], distance)):
                    yield out(links)

    return match


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


LINKS = "a long, b long, key long, filed boolean"


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links `a, b` that connect the distinct fingerprints `print` as all pairs within `distance` bits would."""
    keyed = prints.select("print", F.explode(_keys(distance)).alias("at")).select("at.key", "print", "at.filed")
    first = stored(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_match(distance, BUCKET_ROWS), LINKS))
    large = first.where("key is not null").select("key", F.col("a").alias("print"), "filed")
    if large.isEmpty():
        return first.select("a", "b")
    blocks = large.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / (BUCKET_ROWS // 2)).alias("blocks"))
    block = F.pmod(F.xxhash64("print"), F.col("blocks"))
    others = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda o: F.struct(F.least(block, o).alias("i"), F.greatest(block, o).alias("j")),
    )
    cells = large.join(blocks, "key").select("key", "print", "filed", F.explode(others).alias("cell")).select(
        F.xxhash64("key", "cell.i", "cell.j").alias("key"), "print", "filed"
    )
    second = cells.repartition("key").sortWithinPartitions("key").mapInArrow(_match(distance, None), LINKS)
    return first.where("key is null").select("a", "b").union(stored(second).select("a", "b"))


def _grouped(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """doc_id, mark (a hash of the text), print and the fingerprint `root` that names the group, for every row."""
    rows = stored(docs.select("doc_id", F.xxhash64(whole_text()).alias("mark"), fingerprint(whole_text(), words).alias("print")))
    links = near_links(rows.select("print").distinct(), distance)
    roots = connected_components(links)
    return rows.join(roots, F.col("print") == F.col("node"), "left").select(
        "doc_id", "mark", "print", F.coalesce("root", "print").alias("root")
    )


def near_duplicates(docs: DataFrame, words: int = 5, distance: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 lowercase hex digits), component_id.

    Documents are linked when their fingerprints differ in at most `distance`
    bits; component_id is the smallest doc_id that links lead to. A null text
    is an empty one; texts without words have fingerprint zero and are linked
    like any other. Rows with a null id get the component's smallest id, or
    null if it has none. Other columns are ignored.
    """
    placed = _grouped(docs, words, distance)
    first = stored(placed.groupBy(F.col("root").alias("group")).agg(F.min("doc_id").alias("component_id")))
    return placed.join(small_side(first), F.col("root") == F.col("group")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, distance: int = 3) -> DataFrame:
    """`docs` with one document of each group of near duplicates, that of the smallest doc_id; all columns stay.

    A null id comes last. Rows that repeat an id are told apart by their text;
    rows that repeat both are one document and stay or go together.
    """
    placed = _grouped(docs, words, distance)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "mark")
    first = placed.groupBy(F.col("root").alias("group")).agg(F.min(order).alias("first"), F.max(order).alias("last"))
    first = stored(first.where(F.col("first") != F.col("last")).select("group", "first"))
    gone = placed.join(small_side(first), F.col("root") == F.col("group")).where(order != F.col("first"))
    gone = stored(gone.select(F.col("doc_id").alias("id"), F.col("mark").alias("of_mark")).distinct())
    mark = free_name(docs, "mark")
    marked = docs.withColumn(mark, F.xxhash64(whole_text()))
    same = marked["doc_id"].eqNullSafe(gone["id"]) & (marked[mark] == gone["of_mark"])
    return marked.join(small_side(gone), same, "left_anti").drop(mark)
