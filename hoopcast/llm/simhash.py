"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two 64-bit fingerprints within ``d`` bits agree on at least two of ``d + 2``
blocks of bits. Each pair of blocks therefore deals the distinct fingerprints
into cells, and a binary trie over every cell is joined with itself: pairs of
nodes are followed down together, the bits in which their paths differ add up,
and a pair is dropped once they exceed the limit. A task reports only the
links that connect what it found, at most one per fingerprint, and the
connected components are then formed by distributed star contraction.

Copies share a fingerprint and meet only when results are joined back, so a
group of any size costs one trie leaf. Cells with many distinct fingerprints
are dealt to several tasks, each taking two parts of the cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.work_tables import WorkTables

SHINGLE_WORDS = 4
MAX_BITS = 4
CELL_PART = 8_192
ROWS_AT_ONCE = 100_000
LEAF_PAIRS = 64
_ONE = np.uint64(1)


# ------------------------------------------------------------ fingerprints
def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's SimHash as an unsigned 64-bit number.

    A to Z are lower-cased and words are split at ASCII white space. Every run
    of ``shingle_words`` words, repeats included, is hashed by XXH64 with seed
    42; a shorter text is one shingle. A bit is set if over half the hashes
    have it. Text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    first = (ends - lengths)[:n].tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(first, last)),
                         np.uint64, n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, 65_536):
        part = hashes[start:start + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 row: str = "doc_id") -> DataFrame:
    """``doc_id``, ``row_id`` (the column ``row``) and ``fingerprint`` (a signed long) of each row."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(2)),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found.view(np.int64))],
                                             names=["doc_id", "row_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col(row).cast("long").alias("row_id"),
                       "text").mapInArrow(scan, "doc_id long, row_id long, fingerprint long")


# ---------------------------------------------------------- trie self-join
def _join_labels(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked positions the smallest label of their component, in place."""
    while len(left):
        a, b = label[left], label[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(label, shorter := label[label]):
            label[:] = shorter


def trie_links(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints linked within their cell, each with its component's first.

    ``cells`` and ``prints`` are sorted together. A trie node is a range of
    sorted fingerprints that share their leading bits, and a frame holds node
    pairs of one depth: two ranges and the bits in which their paths differ.
    """
    n = len(prints)
    label = np.arange(n)
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]]) if n else np.zeros(0, np.int64)
    ends = np.r_[starts[1:], n] if n else starts
    ones: dict[int, np.ndarray] = {}
    frames = [(0, starts, ends, starts, ends, np.zeros(len(starts), np.int64))]
    while frames:
        depth, a0, a1, b0, b1, bits = frames.pop()
        if len(a0) > ROWS_AT_ONCE:
            half = len(a0) // 2
            for part in (slice(half, None), slice(half)):
                frames.append((depth, *(x[part] for x in (a0, a1, b0, b1, bits))))
            continue
        size = (a1 - a0) * (b1 - b0)
        small = (size <= LEAF_PAIRS) | (depth == 64)
        _compare_leaves(prints, label, a0[small], b0[small], b1[small] - b0[small], size[small],
                        max_bits)
        a0, a1, b0, b1, bits = (x[~small] for x in (a0, a1, b0, b1, bits))
        if not len(a0):
            continue
        if depth not in ones:
            set_bits = (prints >> np.uint64(63 - depth)) & _ONE
            ones[depth] = np.r_[0, np.cumsum(set_bits.astype(np.int64))]
        count = ones[depth]
        a_mid, b_mid = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])
        same = a0 == b0
        pairs = [(a0, a_mid, b0, b_mid, bits), (a_mid, a1, b_mid, b1, bits),
                 (a0, a_mid, b_mid, b1, bits + 1),
                 tuple(x[~same] for x in (a_mid, a1, b0, b_mid, bits + 1))]
        below = [np.concatenate(x) for x in zip(*pairs)]
        alive = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)
        frames.append((depth + 1, *(x[alive] for x in below)))
    linked = np.flatnonzero(label != np.arange(n))
    return prints[linked], prints[label[linked]]


def _compare_leaves(prints: np.ndarray, label: np.ndarray, a0: np.ndarray, b0: np.ndarray,
                    width: np.ndarray, size: np.ndarray, max_bits: int) -> None:
    """Compare the fingerprints of small node pairs one by one."""
    if not len(size):
        return
    node = np.repeat(np.arange(len(size)), size)
    nth = np.arange(len(node)) - np.repeat(np.cumsum(size) - size, size)
    left, right = a0[node] + nth // width[node], b0[node] + nth % width[node]
    near = (left != right) & (np.bitwise_count(prints[left] ^ prints[right]) <= max_bits)
    _join_labels(label, left[near], right[near])


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of ``max_bits + 2`` blocks that cover 64 bits."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _cell_keys(prints: Column, max_bits: int) -> Column:
    """The cells of a fingerprint, one for each pair of blocks, as longs."""
    value = [F.shiftrightunsigned(prints, low).bitwiseAND((1 << width) - 1)
             for low, width in _blocks(max_bits)]
    return F.array(*[F.xxhash64(F.lit(i), F.lit(j), value[i], value[j])
                     for i, j in combinations(range(max_bits + 2), 2)])


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, cell_part: int = CELL_PART) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values in reach.

    A cell of more than ``cell_part`` fingerprints is dealt into parts of
    about that size, and every two parts meet in one task. Cells are hashes of
    their blocks; two cells that share a hash are only compared needlessly.
    """
    cells = prints.select("fingerprint", F.explode(_cell_keys(F.col("fingerprint"), max_bits))
                          .alias("cell"))
    large = (cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > cell_part)
             .select("cell", F.ceil(F.col("n") / cell_part).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    dealt = (cells.join(large, "cell", "left").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("cell"), "fingerprint"))
    # Parts 0 and 1 meet in one task, in which both are whole.
    whole = dealt.repartition("cell").sortWithinPartitions("cell")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, found in _whole_cells(batches):
            order = np.lexsort((found, cell))
            a, b = trie_links(cell[order], found[order], max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                             names=["a", "b"])

    return whole.mapInArrow(link, "a long, b long").distinct()


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group sorted batches into arrays that end where a cell ends."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    rows = 0
    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)))
        rows += batch.num_rows
        if rows < ROWS_AT_ONCE:
            continue
        cell, found = (np.concatenate(x) for x in zip(*held))
        end = int(np.searchsorted(cell, cell[-1]))
        if end:
            yield cell[:end], found[:end]
        held, rows = [(cell[end:], found[end:])], len(cell) - end
    if rows:
        cell, found = (np.concatenate(x) for x in zip(*held))
        yield cell, found


# -------------------------------------------------------------- components
def components(links: DataFrame, tables: WorkTables) -> DataFrame:
    """The smallest member (``root``) of each linked ``node``'s component.

    Star contraction: every node links its larger neighbours, then its smaller
    ones, to the smallest neighbour, until nothing changes. Nodes that are
    their own root have no row.
    """
    def stars(edges: DataFrame, larger: bool) -> DataFrame:
        ways = edges if not larger else edges.union(edges.select(F.col("b"), F.col("a")))
        lowest = ways.groupBy("a").agg(F.min("b").alias("low")).withColumn(
            "low", F.least("a", "low"))
        met = ways.join(lowest, "a")
        if larger:
            return met.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        others = met.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return others.union(lowest.select("a", F.col("low").alias("b")))

    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = tables.write(ordered.where("a <> b").distinct(), "links-0")
    step, seen = 0, None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, step = state, step + 1
        turned = stars(stars(edges, True).where("a <> b").distinct(), False).where("a <> b")
        edges = tables.write(turned.distinct(), f"links-{step}")
        tables.remove(f"links-{step - 1}")


def _with_roots(firsts: DataFrame, max_bits: int, tables: WorkTables) -> DataFrame:
    """``firsts``, one row per ``fingerprint``, with the ``root`` of its component."""
    roots = components(near_links(firsts.select("fingerprint"), max_bits), tables)
    return (firsts.join(roots, firsts.fingerprint == roots.node, "left")
            .select(*firsts.columns, F.coalesce("root", "fingerprint").alias("root")))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of each row of ``docs``.

    Fingerprints within ``max_bits`` bits are linked, and ``component_id`` is
    the smallest ``doc_id`` that links reach. NULL, empty and blank texts have
    fingerprint 0 and are linked like any other. Repeated rows are separate
    members of one component. Other columns are not read.
    """
    tables = WorkTables(docs.sparkSession, "simhash")
    marked = tables.write(fingerprints(docs, shingle_words).drop("row_id"), "fingerprints")
    firsts = tables.write(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                          "distinct")
    rooted = _with_roots(firsts, max_bits, tables)
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = tables.write(rooted.join(lowest, "root").select("fingerprint", "component_id"),
                           "classes")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                  max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row from each component, that of the smallest ``doc_id``.

    Among rows that repeat this id one stays. A row without an id stays if its
    component has no other. Rows are stored with a number of their own first,
    so that the choice holds when they are read again.
    """
    tables = WorkTables(docs.sparkSession, "one-each")
    rows = tables.write(docs.select(F.struct("*").alias("document"),
                                    F.monotonically_increasing_id().alias("row")), "rows")
    texts = rows.select("document.doc_id", "document.text", "row")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")
    firsts = tables.write(fingerprints(texts, shingle_words, "row").groupBy("fingerprint")
                          .agg(F.min(order).alias("first")), "distinct")
    kept = (_with_roots(firsts, max_bits, tables).groupBy("root").agg(F.min("first").alias("first"))
            .select(F.col("first.row_id").alias("row")))
    return rows.join(kept, "row", "left_semi").select("document.*")
