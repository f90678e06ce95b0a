"""Document quality from text statistics and boosted trees.

One pass over the texts counts words, symbols, repeated lines and repeated
passages. Fixed rules on these counts reject clear junk; gradient-boosted
trees, trained on labelled documents, judge the rest. Trees may only let the
chance of good quality fall as symbols and repetitions grow. A trained forest
is a few flat NumPy arrays, and all rows of a batch descend all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.work_tables import WorkTables

TRAINING_ROWS = 20_000
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_marks", "n_upper", "n_digits", "n_lines"]
# Model inputs and the direction in which quality may move with each (0: free).
FEATURES = {"symbol_share": -1, "dup_line_share": -1, "repeat_share": -1, "distinct_share": 0,
            "word_length": 0, "mark_share": 0, "upper_share": -1, "digit_share": 0,
            "log_words": 0, "words_per_line": 0}
_MARKS = b"!?.,;:"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"
_ODD = np.uint64(0x9E3779B97F4A7C15)


# -------------------------------------------------------------- statistics
def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that the text has twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = mixed * _ODD + codes[i:i + n]
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    if not same.any():
        return 0
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[window:] -= again
    return int((np.cumsum(edges) > 0).sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a whole text; NULL counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip(SPACES)]
    left = len(raw) - len(raw.translate(None, SPACES))
    kinds = [len(raw) - len(raw.translate(None, kind)) for kind in (SYMBOLS, _MARKS, _CAPITALS, _DIGITS)]
    return (len(words), len(text) - left, kinds[0], len(lines) - len(set(lines)),
            repeated_words(words), len(set(words)), kinds[1], kinds[2], kinds[3], len(lines))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of each row's whole text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([count_text(t.as_py()) for t in batch.column(1)], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, rows.reshape(-1, len(COUNTS)).T)],
                names=["doc_id", *COUNTS])

    schema = ", ".join(f"{name} long" for name in ["doc_id", *COUNTS])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    c = {k: np.asarray(v, np.float64) for k, v in counts.items()}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([
        c["n_symbols"] / chars, c["n_dup_lines"] / lines, c["n_repeat_words"] / words,
        c["n_distinct_words"] / words, c["word_chars"] / words, c["n_marks"] / words,
        c["n_upper"] / chars, c["n_digits"] / chars, np.log1p(c["n_words"]), c["n_words"] / lines])


# ------------------------------------------------------------------- trees
@dataclass
class BoostedTrees:
    """Trees as node arrays of shape (trees, nodes); leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray  # the node for values up to the threshold; the other is next to it
    value: np.ndarray
    base: float
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of good quality of each row."""
        trees, node = np.arange(len(self.feature)), np.zeros((len(rows), len(self.feature)), int)
        line = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            right = rows[line, self.feature[trees, node]] > self.threshold[trees, node]
            node = self.child[trees, node] + right
        return 1 / (1 + np.exp(-(self.base + self.value[trees, node].sum(axis=1))))


def fit_trees(rows: np.ndarray, good: np.ndarray, directions: list[int], n_trees: int = 60,
              depth: int = 4, rate: float = 0.2, bins: int = 64, smooth: float = 5.0,
              min_rows: int = 10) -> BoostedTrees:
    """Boosted trees for the logistic loss, with values kept in order where asked.

    A split on a feature with a direction must order its two values that way,
    and all values below either side stay on that side of their middle.
    """
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in rows.T]
    binned = np.column_stack([np.searchsorted(e, x, side="left") for e, x in zip(edges, rows.T)])
    size = 2 ** (depth + 1)
    model = BoostedTrees(np.zeros((n_trees, size), int), np.full((n_trees, size), np.inf),
                         np.tile(np.arange(size), (n_trees, 1)), np.zeros((n_trees, size)),
                         float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1))), depth)
    total = np.full(len(rows), model.base)
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = good - chance, chance * (1 - chance)
        free, queue = 1, [(0, np.arange(len(rows)), -np.inf, np.inf, 0)]
        while queue:
            node, own, low, high, level = queue.pop()
            value = np.clip(slope[own].sum() / (bend[own].sum() + smooth), low, high)
            best = _best_split(binned[own], slope[own], bend[own], directions, edges, smooth,
                               min_rows, low, high) if level < depth else None
            if best is None:
                model.value[tree, node] = rate * value
                total[own] += rate * value
                continue
            column, cut, left, right = best
            model.feature[tree, node], model.threshold[tree, node] = column, edges[column][cut]
            model.child[tree, node] = free
            middle, way = (left + right) / 2, directions[column]
            below = binned[own, column] <= cut
            for place, part, side in ((free, own[below], -way), (free + 1, own[~below], way)):
                queue.append((place, part, max(low, middle) if side > 0 else low,
                              min(high, middle) if side < 0 else high, level + 1))
            free += 2
    return model


def _best_split(binned: np.ndarray, slope: np.ndarray, bend: np.ndarray, directions: list[int],
                edges: list[np.ndarray], smooth: float, min_rows: int, low: float,
                high: float) -> tuple[int, int, float, float] | None:
    """(feature, bin, left value, right value) of the split that gains most."""
    best, gain = None, slope.sum() ** 2 / (bend.sum() + smooth) + 1e-6
    for column, way in enumerate(directions):
        n = len(edges[column])
        if not n:
            continue
        sums = [np.cumsum(np.bincount(binned[:, column], w, n + 1)) for w in (slope, bend, None)]
        (g, h, count), (g_all, h_all, rows) = (s[:-1] for s in sums), (s[-1] for s in sums)
        left = np.clip(g / (h + smooth), low, high)
        right = np.clip((g_all - g) / (h_all - h + smooth), low, high)
        gains = (2 * g * left - (h + smooth) * left ** 2
                 + 2 * (g_all - g) * right - (h_all - h + smooth) * right ** 2)
        allowed = (count >= min_rows) & (rows - count >= min_rows) & (way * (right - left) >= 0)
        gains = np.where(allowed, gains, -np.inf)
        cut = int(gains.argmax())
        if gains[cut] > gain:
            best, gain = (column, cut, float(left[cut]), float(right[cut])), gains[cut]
    return best


# --------------------------------------------------------------- operators
def fit_quality(statistics: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> BoostedTrees | None:
    """Train on about ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). None without both.
    """
    usable = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    share = min(1.0, rows / max(1, usable.count()))
    bucket = F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(1_000_000))
    table = (statistics.join(usable.where(bucket < int(share * 1_000_000)), "doc_id")
             .orderBy("doc_id", *COUNTS).toPandas())
    good = table["quality"].to_numpy(np.float64)
    if not 0 < good.sum() < len(good):
        return None
    return fit_trees(feature_matrix(table), good, list(FEATURES.values()))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the ``COUNTS``, ``base_failed``, ``score`` and ``kept`` of each row.

    ``base_failed`` marks texts of under ``MIN_WORDS`` words or with over
    ``MAX_REPEATED_PERCENT`` percent repeated words; they are never kept, so
    NULL and empty texts are not. Others are kept if their chance of good
    quality is at least one half, or if no labels could be learned from.
    Repeated rows are judged separately; other columns are not read.
    """
    counted = WorkTables(docs.sparkSession, "quality").write(text_statistics(docs), "statistics")
    model = fit_quality(counted, labels)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {name: batch.column(name).to_numpy() for name in COUNTS}
            score = model.score(feature_matrix(counts)) if model else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)],
                                             names=[*batch.schema.names, "score"])

    schema = ", ".join(f"{name} long" for name in ["doc_id", *COUNTS]) + ", score double"
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (counted.mapInArrow(judge, schema).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= 0.5)))
