"""Dropping lines that many documents share.

A line's key is its text without white space at both ends and with A to Z in
lower case. ``LineRuns`` keeps how many documents hold each key, in levelled
sorted runs: every batch of documents adds one run, and when a level has
enough runs they are merged into one run of the next level. Keys that already
count as common are joined away from a new batch, so boilerplate that is in
every batch is stored once. Adding a batch therefore never reads the texts of
earlier ones.

Keys are held as two 64-bit hashes with different seeds.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.llm.text import SPACES, ascii_lower
from hoopcast.llm.work_tables import WorkTables

MIN_DOCS = 10
MIN_CHARS = 1
RUNS_PER_LEVEL = 4
KEY = ["key_a", "key_b"]


def lines_of(text: Column) -> Column:
    """The text's lines; NULL and empty text are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line as it is compared with others."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


def least_passage(text: Column, n_words: int = 5) -> Column:
    """The smallest hash among a text's passages of ``n_words`` words.

    Copies share it, and so do most copies with a few changes. Texts that share
    only some passages rarely do.
    """
    words = F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), f"[{SPACES}]"), lambda w: w != "")
    return F.get(F.transform(F.array(words), lambda w: F.array_min(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - (n_words - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice(w, i, n_words))))), F.lit(0))


def _keyed_lines(docs: DataFrame, identity: list[Column], min_chars: int) -> DataFrame:
    """One row per line whose key is long enough, with its position from 0."""
    line = F.posexplode(lines_of(F.col("text"))).alias("position", "line")
    keyed = docs.select(*identity, line).withColumn("key", line_key(F.col("line")))
    return (keyed.where(F.length("key") >= min_chars)
            .withColumn("key_a", F.xxhash64("key"))
            .withColumn("key_b", F.xxhash64(F.lit(1), "key")).drop("line", "key"))


class LineRuns:
    """Document counts of line keys, built batch by batch."""

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                 runs_per_level: int = RUNS_PER_LEVEL) -> None:
        self.tables = WorkTables(spark, "line-runs")
        self.min_docs, self.min_chars = min_docs, min_chars
        self.runs_per_level = runs_per_level
        self.levels: list[dict[str, DataFrame]] = [{}]
        self._made = 0

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level.values()]

    def _store(self, counts: DataFrame, level: int) -> None:
        """Write a run sorted by key and merge the level when it is full."""
        self._made += 1
        name = f"run-{self._made}"
        if level == len(self.levels):
            self.levels.append({})
        self.levels[level][name] = self.tables.write(counts.sortWithinPartitions(*KEY), name)
        if len(self.levels[level]) >= self.runs_per_level:
            full, self.levels[level] = self.levels[level], {}
            self._store(_merged(full.values()), level + 1)
            for old in full:
                self.tables.remove(old)

    def add(self, docs: DataFrame, origin: Column | None = None) -> None:
        """Count a batch of new documents.

        Each row is one document, unless rows with an equal ``origin`` are to count as one.
        """
        own = F.monotonically_increasing_id() if origin is None else origin
        rows = docs.select("text", own.alias("row"))
        once = _keyed_lines(rows, [F.col("row")], self.min_chars).select("row", *KEY).distinct()
        counts = once.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"))
        for run in self._runs():
            counts = counts.join(run.where(F.col("n_docs") >= self.min_docs), KEY, "left_anti")
        self._store(counts, 0)

    def common(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents of all batches."""
        if not self._runs():
            return self.tables.spark.createDataFrame([], "key_a long, key_b long")
        return _merged(self._runs()).where(F.col("n_docs") >= self.min_docs).select(*KEY)


def _merged(runs: Iterable[DataFrame]) -> DataFrame:
    return (reduce(DataFrame.unionByName, runs).groupBy(*KEY)
            .agg(F.sum("n_docs").alias("n_docs")))


def drop_common_lines(docs: DataFrame, common: DataFrame,
                      min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the lines whose key is in ``common``.

    Returns ``doc_id``, ``text`` (the other lines, joined by newlines),
    ``n_lines`` (before), ``n_dropped`` and ``document``: the whole input row
    with the new text, whatever its other columns are called. Every row stays,
    with empty text if all its lines go; NULL text becomes one empty line.
    Repeated rows are separate documents.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    own = [F.col("doc_id"), F.xxhash64(text).alias("text_hash")]
    dropped = (_keyed_lines(docs.select("doc_id", "text"), own, min_chars)
               .join(common, KEY, "left_semi")
               .groupBy(F.col("doc_id").alias("held_by"), F.col("text_hash").alias("held_hash"))
               .agg(F.collect_set("position").alias("dropped")))
    rows = docs.select(*own, text.alias("whole"), F.struct("*").alias("document"))
    same = F.col("doc_id").eqNullSafe(F.col("held_by")) & (F.col("text_hash") == F.col("held_hash"))
    joined = (rows.join(dropped, same, "left")
              .withColumn("lines", lines_of(F.col("whole"))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    rest = F.array_join(F.transform(kept, lambda i: F.get(F.col("lines"), i)), "\n")
    return (joined.select("doc_id", "document",
                          F.when(F.col("dropped").isNull(), F.col("whole")).otherwise(rest)
                          .alias("text"),
                          F.size("lines").cast("long").alias("n_lines"),
                          F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
            .withColumn("document", F.col("document").withField("text", F.col("text"))))


def dedup_lines(batches: Iterable[DataFrame], docs: DataFrame, min_docs: int = MIN_DOCS,
                min_chars: int = MIN_CHARS, origin: Column | None = None) -> DataFrame:
    """``docs`` without lines found in ``min_docs`` documents of ``batches``.

    ``batches`` are the parts in which ``docs`` arrived; together they hold
    each of its rows once. Without any, every line stays. Rows of a batch with an
    equal ``origin`` count as one document.
    """
    runs = LineRuns(docs.sparkSession, min_docs, min_chars)
    for batch in batches:
        runs.add(batch, origin)
    return drop_common_lines(docs, runs.tables.write(runs.common(), "common"), min_chars)
