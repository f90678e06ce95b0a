"""Nearest vectors by inner product, searched in robust-pruned graphs.

Vectors are dealt into shards by a hash of their id. Each shard is a directed
graph: a new vector searches the graph so far greedily, and of the vectors it
meets it keeps diverse neighbours, dropping any that lies clearly closer to a
neighbour already chosen than to itself. A query walks every shard's graph with
a beam, and the shards' best are merged. The largest inner product is turned
into a smallest distance by one added coordinate that gives all stored vectors
of a shard the same length.

Equal vectors are one graph node with the list of its rows, so a vector that
fills a large part of the table neither bends the graph nor hides others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.llm.work_tables import WorkTables

SHARD_ROWS = 8_192
QUERY_BLOCK = 1_024
DEGREE = 24
BUILD_BEAM = 48
SEARCH_BEAM = 160
RELAXATION = 1.2
WIDTH = 4
GRAPH = "dim int, shard int, vec_ids array<long>, vectors binary, rows_at array<int>, edges binary"


# ------------------------------------------------------------------- graph
def _beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int,
                 entry: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes that each query's beam ends with, nearest first, and squared distances.

    Every step follows the edges of the ``WIDTH`` nearest nodes not yet
    followed. Missing places hold -1 at infinite distance.
    """
    n_queries, everyone = len(queries), np.arange(len(queries))[:, None]
    norms, own = (points ** 2).sum(axis=1), (queries ** 2).sum(axis=1)
    stamp = np.full((n_queries, len(points) + 1), -1, np.int32)
    stamp[:, -1] = stamp[:, entry] = -2
    nodes = np.full((n_queries, beam), -1)
    dist = np.full((n_queries, beam), np.inf, np.float32)
    nodes[:, 0] = entry
    dist[:, 0] = norms[entry] - 2 * queries @ points[entry] + own
    followed = np.zeros((n_queries, beam), bool)
    while True:
        open_dist = np.where(followed, np.inf, dist)
        nearest = np.argpartition(open_dist, WIDTH, axis=1)[:, :WIDTH]
        live = np.isfinite(open_dist[everyone, nearest])
        busy = np.flatnonzero(live.any(axis=1))
        if not len(busy):
            return nodes, dist
        rows = busy[:, None]
        followed[rows, nearest[busy]] = True
        step = np.where(live[busy], nodes[rows, nearest[busy]], -1)
        met = np.where((step >= 0)[:, :, None], edges[step], -1).reshape(len(busy), -1)
        new = stamp[rows, met] == -1
        place = np.broadcast_to(np.arange(met.shape[1], dtype=np.int32), met.shape)
        stamp[np.broadcast_to(rows, met.shape)[new], met[new]] = place[new]
        new &= stamp[rows, met] == place  # a node met twice in this step counts once
        far = norms[met] - 2 * np.matmul(points[met], queries[busy][:, :, None])[:, :, 0] \
            + own[busy][:, None]
        all_dist = np.concatenate([dist[busy], np.where(new, far, np.inf)], axis=1)
        best = np.argsort(all_dist, axis=1, kind="stable")[:, :beam]
        line = np.arange(len(busy))[:, None]
        nodes[busy] = np.concatenate([nodes[busy], np.where(new, met, -1)], axis=1)[line, best]
        followed[busy] = np.concatenate([followed[busy], np.zeros(met.shape, bool)], axis=1)[line, best]
        dist[busy] = all_dist[line, best]


def _prune(points: np.ndarray, owners: np.ndarray, found: np.ndarray, degree: int) -> np.ndarray:
    """Diverse neighbours of each owner among its ``found`` nodes (-1: none)."""
    missing = (found < 0) | (found == owners[:, None])
    near = points[found]
    dist = ((near - points[owners][:, None]) ** 2).sum(axis=2)
    dist[missing] = np.inf
    chosen = np.full((len(owners), degree), -1, np.int32)
    line = np.arange(len(owners))
    left = dist.copy()
    for place in range(degree):
        best = left.argmin(axis=1)
        alive = np.isfinite(left[line, best])
        if not alive.any():
            break
        chosen[alive, place] = found[line, best][alive]
        between = ((near - near[line, best][:, None]) ** 2).sum(axis=2)
        left[RELAXATION ** 2 * between <= dist] = np.inf
        left[line, best] = np.inf
    return chosen


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM) -> np.ndarray:
    """Edges (``degree`` per node, -1: none) over distinct ``points``; node 0 is the entry.

    Nodes enter in batches that grow with the graph. Each is linked both ways,
    and a node with too many links is pruned again.
    """
    n = len(points)
    edges = np.full((n, degree), -1, np.int32)
    done = 1
    while done < n:
        batch = np.arange(done, min(n, done + max(1, min(done, 512))))
        found, _ = _beam_search(points[:done], edges[:done], points[batch], beam, 0)
        edges[batch] = _prune(points, batch, found, degree)
        source = np.repeat(batch, degree)
        target = edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        owners, first, count = np.unique(target, return_index=True, return_counts=True)
        for start in range(0, len(owners), 1024):
            part = slice(start, start + 1024)
            back = np.full((len(owners[part]), int(count[part].max())), -1)
            nth = np.arange(count[part].sum()) - np.repeat(np.cumsum(count[part]) - count[part],
                                                           count[part])
            begin = int(first[part][0])
            back[np.repeat(np.arange(len(back)), count[part]), nth] = source[begin:begin + len(nth)]
            merged = np.concatenate([edges[owners[part]], back], axis=1)
            merged = np.take_along_axis(merged, np.argsort(merged < 0, axis=1, kind="stable"), axis=1)
            full = (merged >= 0).sum(axis=1) > degree
            kept = merged[:, :degree].astype(np.int32)
            if full.any():
                kept[full] = _prune(points, owners[part][full], merged[full], degree)
            edges[owners[part]] = kept
        done = int(batch[-1]) + 1
    return edges


def _equal_lengths(vectors: np.ndarray) -> np.ndarray:
    """Vectors with the coordinate that brings all of them to the longest one's length."""
    squares = (vectors ** 2).sum(axis=1)
    scale = np.sqrt(squares.max())
    rest = np.sqrt(np.maximum(0, 1 - squares / scale ** 2))
    return np.column_stack([vectors / scale, rest]).astype(np.float32)


# --------------------------------------------------------------- operators
def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL, all components finite, not zero."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(wide, lambda x: x != 0), F.lit(False))


def _prepared(vectors: DataFrame) -> DataFrame:
    return (vectors.where(usable(F.col("embedding")))
            .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"),
                    F.size("embedding").alias("dim")))


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One graph per shard over the usable rows of ``vectors`` (``vec_id``, ``embedding``).

    Shards hold about ``shard_rows`` rows of one dimension.
    """
    rows = _prepared(vectors)
    shards = max(1, -(-rows.count() // shard_rows))

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("vec_id", kind="stable")
        wide = np.array(pdf["embedding"].tolist(), np.float64)
        distinct, node = np.unique(wide, axis=0, return_inverse=True)
        mixed = np.random.default_rng(0).permutation(len(distinct))
        place = np.empty_like(mixed)
        place[mixed] = np.arange(len(mixed))
        return pd.DataFrame([{
            "dim": wide.shape[1], "shard": int(pdf["shard"].iloc[0]),
            "vec_ids": pdf["vec_id"].to_numpy(), "vectors": distinct[mixed].tobytes(),
            "rows_at": place[node.ravel()].astype(np.int32),
            "edges": build_graph(_equal_lengths(distinct[mixed])).tobytes()}])

    return (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
            .groupBy("dim", "shard").applyInPandas(build, GRAPH))


def _search_shard(graph: dict, query_ids: np.ndarray, queries: np.ndarray, k: int,
                  beam: int) -> list[np.ndarray]:
    """(query id, vec id, score) of each query's best ``k`` rows of one shard."""
    vectors = np.frombuffer(graph["vectors"]).reshape(-1, queries.shape[1])
    edges = np.frombuffer(graph["edges"], np.int32).reshape(len(vectors), -1)
    vec_ids, rows_at = np.asarray(graph["vec_ids"]), np.asarray(graph["rows_at"])
    by_node = np.argsort(rows_at, kind="stable")  # within a node by vec_id
    ends = np.cumsum(np.bincount(rows_at, minlength=len(vectors)))
    points = _equal_lengths(vectors)
    out = []
    for start in range(0, len(queries), 256):
        part = queries[start:start + 256]
        unit = part / np.linalg.norm(part, axis=1, keepdims=True)
        nodes, _ = _beam_search(points, edges, np.column_stack([unit, np.zeros(len(unit))])
                                .astype(np.float32), beam, 0)
        for query_id, query, near in zip(query_ids[start:start + 256], part, nodes):
            near = near[near >= 0]
            scores = (vectors[near] * query).sum(axis=1)
            counts = np.minimum(ends[near] - np.r_[0, ends][near], k + 1)
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            rows = by_node[np.repeat(np.r_[0, ends][near], counts) + nth]
            ids, score = vec_ids[rows], np.repeat(scores, counts)
            other = ids != query_id
            ids, score = ids[other], score[other]
            best = np.lexsort((ids, -score))[:k]
            out.append((np.full(len(best), query_id), ids[best], score[best]))
    return [np.concatenate(x) for x in zip(*out)]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = SEARCH_BEAM,
            shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    Both have ``vec_id`` and ``embedding``; rows with the query's own id are not
    its neighbours. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score`` in double precision, ties to the smaller id. Vectors that are
    NULL, zero or have NULL or non-finite components take no part, and vectors
    of different dimensions never meet. A repeated query id is asked once, with
    its smallest vector; repeated rows are separate neighbours. Other columns
    are not read.
    """
    spark = vectors.sparkSession
    tables = WorkTables(spark, "graphs")
    index = tables.write(build_index(vectors, shard_rows), "index")
    asked = (_prepared(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
             .withColumn("dim", F.size("embedding")))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    grouped = (asked.groupBy("dim", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
               .agg(F.collect_list("vec_id").alias("query_ids"),
                    F.flatten(F.collect_list("embedding")).alias("asked")))
    shards = index.groupBy("dim").agg(F.collect_list("shard").alias("shards"))
    tasks = (grouped.join(shards, "dim").withColumn("shard", F.explode("shards"))
             .drop("shards", "block").join(index, ["dim", "shard"]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(j)[i] for j, name in enumerate(batch.schema.names)}
                ids = row["query_ids"].values.to_numpy()
                wanted = row["asked"].values.to_numpy().reshape(len(ids), -1)
                graph = {"vectors": row["vectors"].as_buffer(), "edges": row["edges"].as_buffer(),
                         "vec_ids": row["vec_ids"].values, "rows_at": row["rows_at"].values}
                found = _search_shard(graph, ids, wanted, k, beam)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found],
                                                 names=["query_id", "vec_id", "score"])

    found = tasks.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
