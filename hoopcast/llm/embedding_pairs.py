"""Near-duplicate embeddings: links between vectors of one label with a high cosine.

Vectors of length one are near by cosine if they are near by distance. Each of
several tables projects them onto random Gaussian directions and cuts every
projection into steps (p-stable hashing), so that near vectors share a cell in
some table and far ones rarely do. Vectors that share a cell are compared
exactly. Two vectors at the cosine limit share no cell with a chance of one in
600,000, and closer ones far less often.

Equal vectors are one node that counts its rows. Each cell reports only how many
rows its nodes are linked to and a tree that connects them, never their pairs,
and a pair that meets in several tables counts in the first one. Cells with
many nodes are dealt to several tasks, each comparing two parts of the cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.graph_search import usable
from hoopcast.llm.simhash import components
from hoopcast.llm.vectors import by_length, matrix
from hoopcast.llm.work_tables import WorkTables

MIN_COSINE = 0.98
TABLES = 40
PROJECTIONS = 12
STEP_SPANS = 8  # a step in distances of vectors at the cosine limit
CELL_PART = 4_096
ROWS_AT_ONCE = 16_384
SMALL_CELL = 64
PAIRS_AT_ONCE = 200_000
BLOCK = 1_024


# -------------------------------------------------------------------- cells
class CellHash:
    """The cells of unit vectors of one length, in every table."""

    def __init__(self, length: int, min_cosine: float) -> None:
        random = np.random.default_rng(length)
        self.step = STEP_SPANS * np.sqrt(2 * (1 - min_cosine))
        self.directions = random.normal(size=(length, TABLES * PROJECTIONS))
        self.offsets = random.uniform(0, self.step, TABLES * PROJECTIONS)
        self.factors = random.integers(1, 1 << 62, (TABLES, PROJECTIONS)) * 2 + 1

    def cells(self, units: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each vector's cell, one column for each table."""
        found = np.empty((len(units), TABLES), np.int64)
        for a in range(0, len(units), 2_000):
            steps = np.floor((units[a:a + 2_000] @ self.directions + self.offsets) / self.step)
            steps = steps.astype(np.int64).reshape(-1, TABLES, PROJECTIONS)
            found[a:a + 2_000] = (steps * self.factors).sum(axis=2)
        return found


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Vectors scaled to length one, in double precision whatever their size."""
    rows = matrix(column).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def _cells_of(nodes: DataFrame, min_cosine: float) -> DataFrame:
    """``cell``, ``table`` and ``node`` for every table; a cell has one label."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[int, CellHash] = {}
        for batch in batches:
            for length, part in by_length(batch):
                own = hashes.setdefault(length, CellHash(length, min_cosine))
                label = part.column(1).to_numpy()[:, None]
                cells = own.cells(unit_vectors(part.column(2))) + np.arange(TABLES) + label
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells.ravel()), pa.array(np.tile(np.arange(TABLES, dtype=np.int32), len(cells))),
                     pa.array(np.repeat(part.column(0).to_numpy(), TABLES))], names=["cell", "table", "node"])

    return (nodes.select("node", F.xxhash64("label").alias("label"), "embedding")
            .mapInArrow(spread, "cell long, table int, node long"))


def _dealt(cells: DataFrame, cell_part: int) -> DataFrame:
    """Members of all cells with two nodes or more, as tasks compare them.

    A cell of up to ``cell_part`` nodes is one group with ``side`` 0. A larger
    one becomes parts: each part is a group with side 0, and each two parts
    form another one with sides 1 and 2.
    """
    shared = (cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("cell", F.ceil(F.col("n") / cell_part).cast("int").alias("parts")))
    dealt = (cells.join(shared, "cell")
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    group = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    side = (F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1)
            .otherwise(2))
    return dealt.select(F.when(F.col("parts") == 1, F.col("cell")).otherwise(group).alias("cell"),
                        side.alias("side"), "table", "node")


# -------------------------------------------------------------------- links
class CellLinks:
    """Links among the vectors of some whole cells, gathered per position."""

    def __init__(self, units: np.ndarray, sides: np.ndarray, tables: np.ndarray, rows: np.ndarray,
                 cells: np.ndarray, min_cosine: float) -> None:
        self.units, self.sides, self.tables, self.rows = units, sides, tables, rows
        self.cells, self.min_cosine = cells, min_cosine
        self.links = np.zeros(len(units), np.int64)
        self.root = np.arange(len(units))

    def find(self, cell: np.ndarray) -> None:
        """Compare the vectors of each ``cell``; equal cells stand together."""
        starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        sizes = np.diff(np.r_[starts, len(cell)])
        for size in np.unique(sizes[(sizes > 1) & (sizes <= SMALL_CELL)]):
            i, j = np.triu_indices(size, 1)
            alike, step = starts[sizes == size], max(1, PAIRS_AT_ONCE // len(i))
            for a in range(0, len(alike), step):
                first = alike[a:a + step, None]
                self._compare_pairs((first + i).ravel(), (first + j).ravel())
        for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
            self._compare_cell(int(start), int(start + size))

    def _compare_pairs(self, left: np.ndarray, right: np.ndarray) -> None:
        meet = (self.sides[left] == 0) | (self.sides[left] != self.sides[right])
        left, right = left[meet], right[meet]
        near = np.einsum("ij,ij->i", self.units[left], self.units[right]) >= self.min_cosine
        self._link(left[near], right[near])

    def _compare_cell(self, start: int, end: int) -> None:
        """Compare a large cell in blocks, and two parts of one only with each other."""
        parted = self.sides[start] > 0
        middle = start + int(np.searchsorted(self.sides[start:end], 2)) if parted else end
        for a in range(start, middle, BLOCK):
            a_end = min(a + BLOCK, middle)
            for b in range(middle if parted else a, end, BLOCK):
                near = self.units[a:a_end] @ self.units[b:b + BLOCK][:end - b].T >= self.min_cosine
                left, right = np.nonzero(near)
                left, right = left + a, right + b
                self._link(left[left < right], right[left < right])

    def _link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Count near pairs that share no cell of an earlier table, and connect them."""
        for table in range(TABLES):
            later = self.tables[left] > table
            if not later.any():
                break
            known = later & (self.cells[left, table] == self.cells[right, table])
            left, right = left[~known], right[~known]
        np.add.at(self.links, left, self.rows[right])
        np.add.at(self.links, right, self.rows[left])
        while len(left):
            a, b = self.root[left], self.root[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(self.root, shorter := self.root[self.root]):
                self.root = shorter


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches sorted by their first column, regrouped to end where a value ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS_AT_ONCE:
            rows = pa.concat_batches(held)
            cell = rows.column(0).to_numpy()
            end = int(np.searchsorted(cell, cell[-1]))
            if end:
                yield rows.slice(0, end)
            held = [rows.slice(end)]
    if any(b.num_rows for b in held):
        yield pa.concat_batches(held)


def linked_nodes(nodes: DataFrame, min_cosine: float = MIN_COSINE,
                 cell_part: int = CELL_PART) -> DataFrame:
    """``node``, ``links`` and ``root`` for every cell in which a node has a link.

    ``nodes`` has one row for each distinct vector of a ``label``: ``node`` (a
    long), ``rows`` (how often it occurs) and ``embedding``. A node's ``links``
    add up to the rows of other nodes near it, and ``root`` is a node that it
    is connected with.
    """
    members = (_dealt(_cells_of(nodes, min_cosine), cell_part)
               .join(nodes.select("node", "rows", "embedding"), "node")
               .select("cell", "side", "table", "node", "rows", "embedding")
               .repartition("cell").sortWithinPartitions("cell", "side"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[int, CellHash] = {}
        for batch in _whole_cells(batches):
            for length, part in by_length(batch):
                cell, side, table, node, rows = (c.to_numpy() for c in part.columns[:5])
                units = unit_vectors(part.column(5))
                own = hashes.setdefault(length, CellHash(length, min_cosine))
                found = CellLinks(units, side, table, rows, own.cells(units), min_cosine)
                found.find(cell)
                linked = np.flatnonzero(found.links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[linked]), pa.array(found.links[linked]),
                     pa.array(node[found.root[linked]])], names=["node", "links", "root"])

    return members.mapInArrow(link, "node long, links long, root long")


# ---------------------------------------------------------------- operator
def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE,
                           cell_part: int = CELL_PART) -> DataFrame:
    """Links of each row of ``vectors`` (``vec_id``, ``label``, ``embedding``).

    Rows are linked if their labels are equal and not NULL and their vectors'
    cosine is at least ``min_cosine``. Returns ``vec_id``, ``n_links`` (other
    rows linked directly), ``component_id`` (the smallest ``vec_id`` that links
    reach) and ``kept``, whether both ids are the same.

    Vectors that are NULL, empty or zero or have NULL or non-finite entries
    link with nothing, nor do vectors of different lengths. Repeated rows are
    linked like other copies and share one ``kept``. Other columns are not read.
    """
    tables = WorkTables(vectors.sparkSession, "vector-pairs")
    keys = [F.xxhash64("label", "embedding").alias("key_a"),
            F.xxhash64(F.lit(1), "label", "embedding").alias("key_b")]
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding", F.coalesce(
        F.col("label").isNotNull() & usable(F.col("embedding")), F.lit(False)).alias("usable"))
    linkable, alone = rows.where("usable"), rows.where(~F.col("usable"))
    nodes = tables.write(
        linkable.groupBy("label", "embedding")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("vec_id").alias("first_id"))
        .select("*", *keys, F.monotonically_increasing_id().alias("node")), "nodes")
    found = tables.write(linked_nodes(nodes, min_cosine, cell_part), "links")
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), tables)
    rooted = (nodes.select("node", "key_a", "key_b", "rows", "first_id")
              .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(roots.withColumnRenamed("root", "top"), "node", "left")
              .withColumn("top", F.coalesce("top", "node")))
    lowest = rooted.groupBy("top").agg(F.min("first_id").alias("component_id"))
    classes = tables.write(rooted.join(lowest, "top").select(
        "key_a", "key_b", "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("rows") - 1).alias("n_links")), "classes")
    results = ["vec_id", "n_links", "component_id"]
    joined = linkable.select("vec_id", *keys).join(classes, ["key_a", "key_b"]).select(*results)
    single = alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.union(single).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
