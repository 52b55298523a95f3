"""Approximate nearest neighbours by inner product, over partitions learned from the vectors.

A graph joins each vector of a bounded sample with its nearest ones.  Cutting it into
halves of equal size, again and again, keeps most neighbours together.  A small
classifier learns where a vector's neighbours lie; it places every row of the table
in its likeliest partition, and sends each query to as many partitions as are needed
to hold its neighbours with a given certainty.  Those are searched exactly.

Vectors without structure need many partitions, well separated ones few.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.jobs_support import stored

#: Vectors that the partitions are learned from, and the fewest of them in a partition.
SAMPLE_VECTORS, PARTITION_SAMPLE = 8192, 256

#: Neighbours of a vector in the graph.
DEGREE = 20

#: A task compares at most so many rows with so many queries; larger partitions are split.
ROWS_A_TASK, QUERIES_A_TASK = 50_000, 20_000


@dataclass(frozen=True)
class Router:
    """A linear classifier of vectors into partitions; the last row of weights is added to all."""

    weights: np.ndarray

    def shares(self, x: np.ndarray) -> np.ndarray:
        """For each vector, the share of its neighbours to expect in each partition."""
        z = x @ self.weights[:-1] + self.weights[-1]
        p = np.exp(z - z.max(1, keepdims=True))
        return p / p.sum(1, keepdims=True)


def neighbour_graph(x: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """The rows nearest to each row, but for itself."""
    found = []
    for at in range(0, len(x), 1024):
        near = x[at : at + 1024] @ x.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -np.inf
        found.append(np.argpartition(-near, degree, 1)[:, :degree])
    return np.concatenate(found)


def balanced_partitions(graph: np.ndarray, halvings: int, rounds: int = 40) -> np.ndarray:
    """Cut a graph into 2 ** halvings parts of equal size, with few edges between them.

    Values that are averaged along the edges differ least within closely joined
    groups; the median of such values is where each part is halved.
    """
    part = np.zeros(len(graph), np.int64)
    rng = np.random.default_rng(1)
    for _ in range(halvings):
        inside = part[graph] == part[:, None]
        degree, size = np.maximum(1, inside.sum(1)), np.bincount(part)
        value = rng.normal(size=len(graph))
        for _ in range(rounds):
            value = value + (value[graph] * inside).sum(1) / degree
            value -= (np.bincount(part, value) / size)[part]
            value /= np.abs(value).max() or 1
        order = np.lexsort((value, part))
        rank = np.empty(len(graph), np.int64)
        rank[order] = np.arange(len(graph)) - np.repeat(np.cumsum(size) - size, size)
        part = 2 * part + (rank >= size[part] // 2)
    return part


def train_router(x: np.ndarray, partitions: int | None = None, steps: int = 150) -> Router:
    """Learn partitions and their classifier from sample vectors; few vectors share one partition."""
    x = np.unique(x, axis=0)
    halvings = max(0, int(np.log2(max(1, partitions or len(x) // PARTITION_SAMPLE))))
    weights = np.zeros((x.shape[1] + 1, 2**halvings), np.float32)
    if not halvings:
        return Router(weights)
    graph = neighbour_graph(x)
    part = balanced_partitions(graph, halvings)
    share = np.zeros((len(x), 2**halvings), np.float32)
    np.add.at(share, (np.arange(len(x))[:, None], part[graph]), 1 / DEGREE)
    scale = np.float32(np.sqrt((x**2).sum(1).mean()))  # so that the steps suit vectors of any length
    padded = np.hstack([x / scale, np.ones((len(x), 1), np.float32)])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = padded.T @ (Router(weights).shares(padded[:, :-1]) - share) / len(x) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.3 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights[:-1] /= scale
    return Router(weights)


def usable(vector: str) -> Column:
    """Whether a vector can be compared: not NULL, not zero, and all of its numbers finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array, kind: type = np.float64) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def best_in_block(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k rows nearest to each query, exactly; ties go to the smaller id."""
    x, ids = matrix(rows["vector"]), rows["id"].to_numpy()
    q, query = matrix(queries["vector"]), queries["query"].to_numpy()
    out = []
    for at in range(0, len(q) if len(x) else 0, 256):
        part = q[at : at + 256]
        near = part @ x.T
        last = np.partition(near, len(x) - min(k, len(x)), 1)[:, len(x) - min(k, len(x))]
        # Products of equal vectors can differ in the last bits here, so near ties are kept and worked out alike.
        row, column = np.nonzero(near >= (last - 1e-9 * (1 + np.abs(last)))[:, None])
        score = (part[row] * x[column]).sum(1)
        order = np.lexsort((ids[column], -score, row))
        starts = np.searchsorted(row[order], np.arange(len(part)))
        order = order[np.arange(len(order)) - starts[row[order]] < k]
        out.append(pa.table({"query": query[at + row[order]], "id": ids[column[order]], "score": score[order]}))
    return pa.concat_tables(out) if out else pa.table({"query": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})


def nearest(vectors: DataFrame, queries: DataFrame, id: str, vector: str, k: int = 20, certainty: float = 0.9) -> DataFrame:
    """The k rows of ``vectors`` found nearest to each of ``queries``, by inner product.

    Returns query_id, rank from 1, ``id`` and score; ties go to the smaller id, and a
    query's own id is left out.  Both tables need whole-number ids.  Vectors that are
    NULL, zero or hold anything but finite numbers take no part, nor do those of
    another length than most.  ``certainty`` is the share of its neighbours that the
    partitions searched for a query should hold.
    """
    clean = lambda df: df.where(usable(vector)).select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null")
    rows, asked = clean(vectors), clean(queries)
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows, asked = (df.where(F.size("vector") == (length["length"] if length else 0)) for df in (rows, asked))
    # Equal vectors tie, so only the smallest ids of each can be among the nearest.
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    rows = rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).toArrow()
    router = train_router(matrix(sample["vector"], np.float32)) if len(sample) else Router(np.zeros((1, 1)))

    def placed(batches):
        for b in batches:
            if len(b):
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(router.shares(matrix(b["vector"])).argmax(1).astype(np.int32))], names=["id", "vector", "part"])

    def routed(batches):
        for b in batches:
            if len(b):
                shares = router.shares(matrix(b["vector"]))
                order = np.argsort(-shares, 1)
                before = np.cumsum(np.take_along_axis(shares, order, 1), 1) - np.take_along_axis(shares, order, 1)
                needed = before < certainty
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(needed.sum(1))).astype(np.int32), order[needed].astype(np.int32))
                yield pa.RecordBatch.from_arrays([*b.columns, lists], names=["query", "vector", "parts"])

    kind = rows.schema["vector"].dataType.simpleString()
    index = stored(rows.mapInArrow(placed, f"id long, vector {kind}, part int"), "vector-partitions")
    # Queries with equal vectors are searched once.
    distinct = asked.groupBy("vector").agg(F.min("id").alias("query")).select("query", "vector")
    routes = stored(distinct.mapInArrow(routed, f"query long, vector {kind}, parts array<int>"), "vector-queries")
    sizes = {r["part"]: r["count"] for r in index.groupBy("part").count().collect()}
    slices = max(1, -(-routes.count() // QUERIES_A_TASK))
    blocks = F.create_map(*[F.lit(x) for part, n in (sizes or {0: 1}).items() for x in (part, -(-n // ROWS_A_TASK))])
    dealt = index.select("*", F.pmod(F.xxhash64("id"), blocks[F.col("part")]).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    sent = routes.select("query", "vector", F.pmod(F.xxhash64("query"), F.lit(slices)).cast("int").alias("slice"), F.explode("parts").alias("part"))
    sent = sent.where(F.col("part").isin(list(sizes))).select("*", F.explode(F.sequence(F.lit(0).cast("long"), (blocks[F.col("part")] - 1).cast("long"))).alias("block"))
    keys = ["part", "block", "slice"]
    found = dealt.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(lambda a, b: best_in_block(a, b, k + 1), "query long, id long, score double")
    ranked = lambda df, by, most: df.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), "id"))).where(F.col("rank") <= most)
    best = ranked(found, "query", k + 1).drop("rank")
    own = asked.withColumnRenamed("id", "query_id").join(routes.select("query", "vector"), "vector").select("query_id", "query")
    answers = ranked(own.join(best, "query").where("id <> query_id"), "query_id", k)
    return answers.select("query_id", "rank", F.col("id").alias(id), "score")
