"""From raw documents to packed training sequences.

Every stage works on all rows that the one before it kept. Between stages the
documents are written to the session's shared folder and read again, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.llm import line_dedup, mixing, packing, simhash, toxicity
from hoopcast.llm.work_tables import WorkTables


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the folder's labels, lets pass."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share.

    Copies of a document count as one, or else they would all lose their whole
    text before one of them is kept.
    """
    copies = line_dedup.least_passage(F.col("text"))
    return line_dedup.dedup_lines([docs], docs, origin=copies).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with close SimHash fingerprints."""
    return simhash.keep_one_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, each from one document."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    tables = WorkTables(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        docs = tables.write(stage(spark, docs, sf_dir), f"stage-{number}")
        if number:
            tables.remove(f"stage-{number - 1}")
    return STAGES[-1][1](spark, docs, sf_dir)
