"""Exact nearest neighbours by inner product, over Voronoi cells.

Some vectors serve as pivots, and every vector belongs to the cell of its
nearest pivot. A cell's summary (its pivot and its radius) bounds the score any
of its vectors can reach with a query. The scores with the pivots themselves
show what the query reaches at least. A query is sent only to cells whose bound
is not below that; each cell is then solved locally. Queries travel in groups
from neighbouring cells, and a cell's vectors go only to the groups that need them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.llm.common import small_side, stored

#: Vectors of a cell that are searched together, and queries that are searched for together.
BLOCK_ROWS = 8192
QUERY_ROWS = 32_768
SCORES_AT_ONCE = 4_000_000
#: Below this, sums of products of whole numbers are exact in double precision.
EXACT = 2.0**53


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, width)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact whatever their size; clipped to 64 bits."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, a.shape[1]) < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape)
    limit = (1 << 63) - 1
    return np.clip(whole(a) @ whole(b).T, -limit, limit).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest scores of each row, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    k = min(k, len(ids))
    ordered = scores[:, order]
    least = np.partition(ordered, len(ids) - k, axis=1)[:, len(ids) - k, None]
    above, level = ordered > least, ordered == least
    free = k - above.sum(axis=1, keepdims=True)
    row, column = np.nonzero(above | (level & (np.cumsum(level, axis=1) <= free)))
    return row, order[column]


def worth_visiting(x: np.ndarray, centre: np.ndarray, radius: np.ndarray, itself: np.ndarray, k: int) -> np.ndarray:
    """For each query `x` and each cell, whether the cell may hold one of the query's k best.

    A vector within `radius` of the pivot scores at most what the pivot does,
    plus the query's length times the radius. The k-th best pivot other than
    the query `itself` is what a vector has to reach. Empty cells have radius -1.
    """
    reached = x @ centre.T
    bound = reached + np.sqrt((x * x).sum(1))[:, None] * radius
    others = np.where(itself, -np.inf, reached)
    least = np.sort(others, axis=1)[:, -k, None] if len(centre) >= k else np.full((len(x), 1), -np.inf)
    return (radius >= 0) & ((bound + 1e-9 * (1 + np.abs(bound)) >= least) | np.isinf(least))


def query_parts(centre: np.ndarray, asking: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups of about `most` queries: the first group of each cell's queries, and over how many they are spread.

    `asking` counts the queries of each cell. Cells that share a group are
    neighbours, as each is followed by the nearest one left.
    """
    first, spread = np.zeros(len(asking), np.int64), np.maximum(1, -(-asking // most))
    left, cell, part, held = set(range(len(asking))), 0, 0, 0
    while left:
        left.remove(cell)
        if held and held + asking[cell] > most:
            part, held = part + 1, 0
        first[cell], held = part, held + asking[cell]
        if spread[cell] > 1:
            part, held = part + int(spread[cell]), 0
        cell = min(left, key=lambda c: ((centre[c] - centre[cell]) ** 2).sum(), default=0)
    return first, spread


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, pivots: int = 32,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank (from 1), vec_id, score.

    Each component x counts as floor(scale * x). Queries are the rows where
    `is_query` holds, a condition on the id; every other row is a candidate.
    Ties go to the smaller id. Vectors that are null or hold a null or
    non-finite component, and rows without an id, take no part. Shorter vectors
    are filled up with zeros. A query with fewer than k candidates gets all.
    """
    usable = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    ).where(F.col("id").isNotNull() & usable).withColumn("row", F.monotonically_increasing_id())
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((len(batch), width))
            for i, v in enumerate(batch.column("v")):
                found[i, : len(v)] = np.floor(scale * np.array(v.values, dtype=np.float64))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "id", "asks")), pa.array([f.tobytes() for f in found], pa.binary())],
                names=["row", "id", "asks", "x"],
            )

    points = stored(rows.mapInArrow(whole, "row long, id long, asks boolean, x binary"))
    chosen = points.orderBy(F.xxhash64("row"), "row").select("row", "x").limit(pivots).collect()
    if not chosen:
        return points.selectExpr("id query_id", "cast(0 as int) rank", "id vec_id", "id score").limit(0)
    centre = np.frombuffer(b"".join(r["x"] for r in chosen)).reshape(len(chosen), width)
    centre_row = np.array([r["row"] for r in chosen])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            distance = (x * x).sum(1)[:, None] - 2 * (x @ centre.T) + (centre * centre).sum(1)
            cell = distance.argmin(1)
            away = np.sqrt(((x - centre[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell, pa.int32()), pa.array(away)], names=[*batch.schema.names, "cell", "away"]
            )

    placed = stored(points.mapInArrow(place, "row long, id long, asks boolean, x binary, cell int, away double"))
    summary = placed.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asking"), F.max("away").alias("radius")
    ).collect()
    radius, blocks, asking = np.full(len(centre), -1.0), np.ones(len(centre), np.int64), np.zeros(len(centre), np.int64)
    for r in summary:
        radius[r["cell"]], blocks[r["cell"]], asking[r["cell"]] = r["radius"], -(-r["n"] // BLOCK_ROWS), r["asking"]
    first_part, own_parts = query_parts(centre, asking, QUERY_ROWS)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            row, home = batch.column("row").to_numpy(), batch.column("cell").to_numpy()
            part = first_part[home] + row % own_parts[home]
            query, cell = np.nonzero(worth_visiting(x, centre, radius, row[:, None] == centre_row, k))
            copies = blocks[cell]
            block = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            query, cell = np.repeat(query, copies), np.repeat(cell, copies)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(query)) for c in ("row", "id", "x")),
                 pa.array(cell, pa.int32()), pa.array(block, pa.int64()), pa.array(part[query], pa.int64())],
                names=["row", "id", "x", "cell", "block", "part"],
            )

    where = "row long, id long, x binary, cell int, block long, part long"
    asked = stored(placed.where("asks").select("row", "id", "x", "cell").mapInArrow(send, where))
    salt = F.pmod(F.xxhash64("row"), F.element_at(F.lit(blocks.tolist()), F.col("cell") + 1))
    needed = stored(asked.select(F.col("cell").alias("of"), F.col("part").alias("to")).distinct())
    data = placed.select("row", "id", "x", "cell", salt.alias("block")).join(small_side(needed), F.col("cell") == F.col("of"))
    data = data.select("row", "id", "x", "cell", "block", F.col("to").alias("part"))

    def solve(found: pa.Table, queries: pa.Table) -> pa.Table:
        out = [[], [], [], []]
        if len(found) and len(queries):
            x, ids, own = _matrix(found["x"], width), found["id"].to_numpy(), found["row"].to_numpy()
            q, q_ids, q_row = _matrix(queries["x"], width), queries["id"].to_numpy(), queries["row"].to_numpy()
            lowest = np.iinfo(np.int64).min
            for at in range(0, len(q), step := max(1, SCORES_AT_ONCE // len(x))):
                scores = _products(q[at : at + step], x)
                scores[q_row[at : at + step, None] == own] = lowest
                row, column = best(scores, ids, k)
                real = scores[row, column] > lowest
                row, column = row[real], column[real]
                for o, v in zip(out, (q_row[at + row], q_ids[at + row], ids[column], scores[row, column])):
                    o.append(v)
        names = ["query_row", "query_id", "vec_id", "score"]
        return pa.table({n: pa.array(np.concatenate(o) if o else [], pa.int64()) for n, o in zip(names, out)})

    keys = ["cell", "block", "part"]
    local = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        solve, "query_row long, query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
