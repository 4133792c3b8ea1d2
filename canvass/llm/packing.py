"""Packing documents into training sequences with little waste.

Every partition packs its own pieces best-fit. Sequences that are nearly full
are done. The others move on as single items to fewer partitions, where they
are packed again, and so on until one partition is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import stored, whole_text
from canvass.llm.token_ids import encoder, portions

PIECE = "doc_id {id}, piece int, start long, length long, ids_crc32 long{ids}"
#: Items packed together; a larger partition is packed in several rounds.
ROUND_ITEMS = 100_000
FAN_IN = 8


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length, ids_crc32, and ids if `keep_ids`.

    A document is its token ids followed by `end_id`. One of more than
    `capacity` ids is cut into pieces of that length, the first of which takes
    what is left over. A null text is an empty one: a single `end_id`.
    """
    kind = docs.schema["doc_id"].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.uint32(end_id)
        encode = encoder(tokenizer).encode
        for batch in batches:
            for part in portions(batch):
                origin, number, start, length, check, ids = [], [], [], [], [], []
                for row, found in enumerate(encode(part.column(1))):
                    found = np.append(found, end)
                    total = len(found)
                    edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    for i, (a, b) in enumerate(zip(edges, edges[1:])):
                        own = found[a:b]
                        origin.append(row)
                        number.append(i)
                        start.append(a)
                        length.append(b - a)
                        check.append(zlib.crc32(own))
                        if keep_ids:
                            ids.append(own.astype(np.int32))
                columns = [
                    part.column(0).take(pa.array(origin, pa.int64())), pa.array(number, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, length, check)),
                ]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = PIECE.format(id=kind.simpleString(), ids=", ids array<int>" if keep_ids else "")
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, each into the fullest bin that has room."""
    bins = np.empty(len(lengths), np.int64)
    spare: list[list[int]] = [[] for _ in range(capacity + 1)]
    nonempty = made = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        fitting = nonempty >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = spare[room].pop()
            if not spare[room]:
                nonempty ^= 1 << room
        else:
            room, chosen, made = capacity, made, made + 1
        bins[item] = chosen
        left = room - need
        if not spare[left]:
            nonempty |= 1 << left
        spare[left].append(chosen)
    return bins


def _pack_partition(capacity: int, slack: int):
    """For mapInArrow over (used, items): best-fit bins as (used, items, done)."""

    def packed(used: np.ndarray, items: pa.ListArray) -> pa.RecordBatch:
        bins = best_fit(used, capacity)
        order = np.argsort(bins, kind="stable")
        items = items.take(pa.array(order))
        first = np.flatnonzero(np.diff(bins[order], prepend=-1))
        sizes = np.add.reduceat(used[order], first)
        offsets = np.append(items.offsets.to_numpy()[first], items.offsets.to_numpy()[-1])
        inner = items.flatten()
        joined = pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), inner, type=items.type)
        done = capacity - sizes <= slack
        return pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64()), joined, pa.array(done)], names=["used", "items", "done"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ROUND_ITEMS:
                yield packed(*_columns(held))
                held = []
        if sum(map(len, held)):
            yield packed(*_columns(held))

    return run


def _columns(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, pa.ListArray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    items = table["items"]
    return table["used"].to_numpy(), items.chunk(0) if isinstance(items, pa.ChunkedArray) else items


def pack(items: DataFrame, capacity: int = 1024, slack: int | None = None, task_items: int = ROUND_ITEMS) -> DataFrame:
    """Place every row of `items` in a sequence: its columns, then sequence_id and offset.

    `length` says how much room a row takes, from 1 to `capacity`. A sequence
    with at most `slack` places free (by default 1 in 256) is done; the others
    are merged level by level in ever fewer tasks, as long as each has about
    `task_items` of them at most.
    """
    slack = capacity // 256 if slack is None else slack
    columns = items.columns
    run = _pack_partition(capacity, slack)
    start = items.select(F.col("length").cast("long").alias("used"), F.array(F.struct(*columns)).alias("items"))
    kind = start.schema["items"].dataType.simpleString()
    level = stored(start.mapInArrow(run, f"used long, items {kind}, done boolean"))
    done, parts = level.where("done"), level.rdd.getNumPartitions()
    while True:
        rest = level.where("not done").select("used", "items")
        fewer = max(-(-parts // FAN_IN), -(-rest.count() // task_items))
        if fewer >= parts:
            break
        rest, parts = rest.repartition(fewer), fewer
        level = stored(rest.mapInArrow(run, f"used long, items {kind}, done boolean"))
        done = done.union(level.where("done"))
    sequences = done.union(level.where("not done")).withColumn("sequence_id", F.monotonically_increasing_id())
    before = F.aggregate(
        F.slice("items", 1, F.col("place")), F.lit(0).cast("long"), lambda total, x: total + x["length"]
    )
    return sequences.select("sequence_id", "items", F.posexplode("items").alias("place", "item")).select(
        "item.*", "sequence_id", before.alias("offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Columns are those of `pieces`, then sequence_id and offset. Rows that
    repeat an id are separate documents. An empty table gives no rows.
    """
    return pack(pieces(docs, tokenizer, capacity, end_id, keep_ids), capacity)
