"""A Merkle tree over a corpus, with a witness for each document.

A tree is built by appending leaves in order. Each run of neighbours becomes
one node of the next level. A subtree whose run is still open carries a partial
witness for its leaves, which every sibling that completes later extends.

Leaves are appended in blocks of a fixed span, so that no task sees a whole
tree. The root of each block is then appended in turn, as a leaf of the tree
above, until one root is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.llm.common import small_side, stored

#: Nodes in a run.
ARITY = 3
#: Stands for the node itself among its siblings in one step of a witness.
SELF = "*"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf(**changed: Column) -> Column:
    """Digest of a document's FIELDS, of which `changed` may replace some.

    A value is written as its number of UTF-8 bytes, a colon and its text; null is a hyphen.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written), 256)


def fold(digest: Column, path: str = "path") -> Column:
    """The root that a leaf leads to by way of its witness."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.replace(step, F.lit(SELF), node), 256))


def siblings(path: str = "path") -> Column:
    """All digests of a witness, from the leaf's level upwards and from left to right."""
    return F.replace(F.array_join(path, ""), F.lit(SELF), F.lit(""))


class OpenTree:
    """A tree that grows leaf by leaf; each leaf's witness is a list that the tree goes on extending."""

    def __init__(self, levels: int) -> None:
        self.runs: list[list[list]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str, witnesses: list[list[str]], level: int = 0) -> None:
        """Add a complete subtree, given by its digest and the witnesses of its leaves."""
        run = self.runs[level]
        before = "".join([node[0] for node in run])
        for node in run:
            node[1] += digest
        run.append([digest, before + SELF, witnesses])
        if len(run) == ARITY:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        inside = []
        for _, step, witnesses in run:
            for witness in witnesses:
                witness.append(step)
            inside += witnesses
        self.append(hashlib.sha256("".join([node[0] for node in run]).encode()).hexdigest(), inside, level + 1)

    def root(self, size: int) -> str:
        """Close what is open: up to one root for the `size` nodes of the whole tree, or up to the block's last level."""
        height = 0
        while height < len(self.runs) - 1 and size > 1:
            size, height = -(-size // ARITY), height + 1
        for level in range(height):
            if self.runs[level]:
                self._close(level)
        return self.runs[height][0][0]


def _blocks(levels: int, inside: bool):
    """A function for mapInArrow over rows with (tree, place, size, digest), in order of tree and place.

    It yields each block as a row (tree, place, size, digest) of the tree
    above or, if `inside`, every row as it is, with its witness within the
    block in `path`.
    """
    span = ARITY**levels
    names = ["tree", "place", "size", "digest"]

    def blocks(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        columns = zip(*found) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, tree, size = None, OpenTree(levels), 0
        held, paths, found = [], [], []
        for batch in batches:
            done = 0
            for number, place, total, digest in zip(*(batch.column(c).to_pylist() for c in names)):
                if key != (number, place // span):
                    if key:
                        found.append((*key, -(-size // span), tree.root(size)))
                    key, tree, size, done = (number, place // span), OpenTree(levels), total, len(paths)
                if inside:
                    paths.append([])
                tree.append(digest, paths[-1:])
            roots, found = found, []
            if not inside:
                yield blocks(roots)
                continue
            held.append(batch)
            if done:
                table = pa.Table.from_batches(held)
                yield from _with_paths(table.slice(0, done), paths[:done])
                held, paths = table.slice(done).to_batches(), paths[done:]
        if key:
            found = [(*key, -(-size // span), tree.root(size))]
            yield from _with_paths(pa.Table.from_batches(held), paths) if inside else [blocks(found)]

    return run


def _with_paths(table: pa.Table, paths: list[list[str]]) -> list[pa.RecordBatch]:
    return table.append_column("path", pa.array(paths, pa.list_(pa.string()))).combine_chunks().to_batches()


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """`rows` with their `place` in their `tree`, from 0 in the given order, and the tree's `size`; stored."""
    ordered = stored(rows.orderBy("tree", *order).withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33)
    runs = ordered.groupBy(F.col("tree").alias("of"), part.alias("part")).agg(
        F.min("row").alias("first"), F.count(F.lit(1)).alias("n")
    )
    whole = Window.partitionBy("of")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = stored(runs.select(
        "of", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size")
    ))
    return ordered.join(small_side(runs), (F.col("tree") == F.col("of")) & (part == F.col("part"))).withColumn(
        "place", F.col("row") + F.col("shift")
    ).drop("of", "part", "shift", "row")


def _grow(nodes: DataFrame, levels: int) -> DataFrame:
    """`nodes` (tree, place, size, digest and others) with each one's whole witness `path` and its tree's `root`."""
    block = F.floor(F.col("place") / ARITY**levels)
    nodes = stored(nodes.repartition("tree", block).sortWithinPartitions("tree", "place"))
    names = "tree long, place long, size long, digest string"
    tops = stored(nodes.select("tree", "place", "size", "digest").mapInArrow(_blocks(levels, inside=False), names))
    if tops.where("size > 1").isEmpty():
        above = tops.select("tree", "place", F.expr("cast(array() as array<string>)").alias("path"), F.col("digest").alias("root"))
    else:
        above = _grow(tops, levels).select("tree", "place", "path", "root")
    above = stored(above.select(F.col("tree").alias("of"), F.col("place").alias("above"), F.col("path").alias("more"), "root"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
    found = nodes.mapInArrow(_blocks(levels, inside=True), f"{kinds}, path array<string>")
    return found.join(small_side(above, 100_000), (F.col("tree") == F.col("of")) & (block == F.col("above"))).withColumn(
        "path", F.concat("path", "more")
    ).drop("of", "above", "more")


def manifest(docs: DataFrame, levels: int = 8, **extra: Column) -> DataFrame:
    """One row per document: doc_id, source, leaf, subroot, root, path, and the columns `extra`.

    Each source has a tree of its own, with leaves in ascending order of doc_id
    (null first, rows that repeat an id by their digest). The roots of these
    trees, by source (null first, bytewise), are the leaves of the tree that
    ends in `root`. `path` is the document's witness: fold(leaf) gives the root
    again. A task holds blocks of ARITY**levels leaves. `docs` needs the columns FIELDS and may have others; `extra` are
    expressions over it, named other than the columns above. An empty table
    gives no rows.
    """
    leaves = stored(docs.select("doc_id", "source", leaf().alias("digest"), *[c.alias(n) for n, c in extra.items()]))
    sources = leaves.select(F.col("source").alias("from")).distinct().withColumn("tree", F.lit(0).cast("long"))
    sources = stored(_placed(sources, ["from"]).select("from", F.col("place").alias("tree"), F.col("size").alias("trees")))
    rows = leaves.join(small_side(sources), F.col("source").eqNullSafe(F.col("from"))).drop("from")
    found = _grow(_placed(rows, ["doc_id", "digest"]), levels).withColumnRenamed("root", "subroot")
    roots = _grow(found.groupBy("tree", "trees").agg(F.first("subroot").alias("digest")).select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("size"), "digest"
    ), levels)
    roots = stored(roots.select(F.col("place").alias("of"), F.col("path").alias("more"), "root"))
    return found.join(small_side(roots, 100_000), F.col("tree") == F.col("of")).select(
        "doc_id", "source", F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "more").alias("path"), *extra
    )
