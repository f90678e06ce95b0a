"""Credentials in texts, with false alarms removed by a random forest.

Patterns propose what may be one: values after "=" or ":", passwords in link
addresses, and single words that mix letters with digits. A forest trained on
labelled findings then judges each by its length, its changes between kinds of
characters, how much of it words of the texts' own dictionary cover, whether it is
part of a path, and the words before and after it. All steps are built-in
functions of Spark and its machine-learning library.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAINING_FINDINGS = 40_000
DICTIONARY_WORDS = 5_000
NEIGHBOURS = 200
CONTEXT = 40
_END = r"[^\s\"'<>,;.)\]}]"
# A value in quotes ends with them; another one ends before white space, without the
# marks that close a clause. The first condition is cheap and rarely holds.
ASSIGNED = (r"(?<=[=:>][\s\"']{0,4})(?:(?<=[=:>]\s{0,3}\")[^\"\n]+(?=\")|(?<=[=:>]\s{0,3}')[^'\n]+(?=')"
            rf"|(?<=://[^\s:/@]{{1,64}}:)[^\s@]+(?=@)|(?![=:>/]|\w{{1,20}}://)(?:[^\s\"'<>]*{_END}))")
MIXED = (r"(?<![^\s\"'(])(?![^\s\"'<>=:]*+[=:])(?=[^\s\"'0-9=:]{0,64}[0-9])(?=[^\s\"'A-Za-z=:]{0,64}[A-Za-z])"
         rf"[^\s\"'<>=:]{{5,}}{_END}")
CANDIDATE = f"{ASSIGNED}|{MIXED}"
LEAST_CHARS = 4
FEATURES = ["length", "transitions", "digit_share", "upper_share", "symbol_share", "variety", "only_hex", "covered",
            "in_path"]


def candidates(docs: DataFrame) -> DataFrame:
    """Each candidate of ``docs`` with its ``position`` (from 0) and its surroundings.

    Returns ``doc_id``, ``position``, ``candidate``, ``before`` and ``after``
    (up to 40 characters each). Texts that are NULL or hold no candidate have
    no rows. Repeated rows are searched separately; other columns are not read.
    """
    found = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                         F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"),
                         F.split("text", CANDIDATE, -1).alias("gaps"))
             .where(F.size("found") > 0))
    # What stands before a candidate may be another one, so both sides keep the neighbour's end.
    before = F.transform("gaps", lambda gap, i: F.right(
        F.concat(F.coalesce(F.get("found", i - 1), F.lit("")), gap), F.lit(CONTEXT)))
    after = F.transform(F.slice("gaps", F.lit(2), F.size("found")), lambda gap: F.left(gap, F.lit(CONTEXT)))
    each = F.arrays_zip(F.col("found").alias("candidate"), before.alias("before"), after.alias("after"),
                        F.transform("gaps", F.length).alias("skipped"))
    hits = found.select("doc_id", "row", F.posexplode(F.slice(each, F.lit(1), F.size("found"))).alias("nth", "hit"))
    passed = F.sum(F.col("hit.skipped") + F.length("hit.candidate")).over(Window.partitionBy("row").orderBy("nth"))
    return (hits.select("doc_id", (passed - F.length("hit.candidate")).alias("position"), "hit.candidate",
                        "hit.before", "hit.after").where(F.length("candidate") >= LEAST_CHARS))


def common_words(docs: DataFrame, count: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of three letters or more, for dictionary coverage."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    top = (words.where(F.length("word").between(3, 20)).groupBy("word").count()
           .orderBy(F.desc("count"), "word").limit(count))
    return [r.word for r in top.collect()]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """``findings`` with the ``FEATURES`` of each candidate, and its own and its neighbours' ``words``."""
    value, size = F.col("candidate"), F.length("candidate")
    change = r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])"
    share = lambda kind: F.length(F.regexp_replace(value, f"[^{kind}]", "")) / size
    # "DB_pass" and "dbPass" are read as the words "db" and "pass".
    parts = F.regexp_extract_all(value, F.lit(r"\p{Lu}?\p{Ll}+|\p{Lu}+"), F.lit(0))
    known = F.filter(parts, lambda w: F.lower(w).isin(dictionary or [""]))
    near = F.concat(F.transform(F.slice(F.reverse(_words(F.col("before"))), 1, 3), lambda w: F.concat(F.lit("<"), w)),
                    F.transform(F.slice(_words(F.col("after")), 1, 4), lambda w: F.concat(F.lit(">"), w)),
                    _words(value))
    return findings.withColumns({
        "length": size.cast("double"),
        "transitions": F.regexp_count(value, F.lit(change)) / size,
        "digit_share": share("0-9"), "upper_share": share("A-Z"), "symbol_share": share(r"^\p{L}0-9"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / size,
        "only_hex": value.rlike("^[0-9a-fA-F-]+$").cast("double"),
        "covered": F.length(F.array_join(known, "")) / size,
        "in_path": (value.contains("/") | F.col("before").rlike(r"[/\\.]$")).cast("double"),
        "words": near})


def train_filter(findings: DataFrame, dictionary: list[str], rows: int = TRAINING_FINDINGS,
                 seed: int = 7) -> PipelineModel | None:
    """Fit the forest on about ``rows`` findings with a ``label`` (1: a credential).

    Both labels fill up to half of the rows, chosen by a hash of the candidate.
    Findings with a NULL label are left out. None if a label is missing.
    """
    counts = {r.label: r["count"] for r in findings.where(F.col("label").isin(0, 1))
              .groupBy(F.col("label").cast("int").alias("label")).count().collect()}
    if set(counts) != {0, 1}:
        return None
    place = F.pmod(F.xxhash64("candidate", "doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("label") == 1, min(1.0, rows / 2 / counts[1])).otherwise(
        min(1.0, rows / 2 / counts[0]))
    chosen = with_features(findings.where(F.col("label").isin(0, 1) & (place < share)), dictionary).select(
        *FEATURES, "words", F.col("label").cast("double").alias("label")).orderBy("label", *FEATURES, "words")
    words = CountVectorizer(inputCol="words", outputCol="known_words", vocabSize=NEIGHBOURS, minDF=2.0, binary=True)
    inputs = VectorAssembler(inputCols=[*FEATURES, "known_words"], outputCol="inputs")
    forest = RandomForestClassifier(featuresCol="inputs", labelCol="label", numTrees=60, maxDepth=12, seed=seed,
                                    featureSubsetStrategy="0.3")
    return Pipeline(stages=[words, inputs, forest]).fit(chosen)


def judged(findings: DataFrame, dictionary: list[str], model: PipelineModel | None) -> DataFrame:
    """``findings`` with the chance ``score`` that each is a credential; 1 without a model."""
    if model is None:
        return findings.withColumn("score", F.lit(1.0))
    scored = model.transform(with_features(findings, dictionary))
    return scored.select(*findings.columns, F.get(vector_to_array("probability"), F.lit(1)).alias("score"))


def scan_secrets(findings: DataFrame, dictionary: list[str], model: PipelineModel | None) -> DataFrame:
    """``doc_id``, ``position``, ``length``, ``score`` and ``is_secret`` of each finding.

    The credential itself is not returned. Without a model every finding counts.
    """
    return judged(findings, dictionary, model).select(
        "doc_id", "position", F.length("candidate").alias("length"), "score", (F.col("score") > 0.5).alias("is_secret"))


def labelled(findings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``findings`` with a ``label`` from ``verdicts`` (``doc_id``, ``candidate``, ``is_real``).

    Verdicts name every real credential of a text, so a finding without one is a false alarm.
    """
    real = verdicts.where("is_real").select("doc_id", "candidate", F.lit(1).alias("label")).distinct()
    return findings.join(real, ["doc_id", "candidate"], "left").fillna(0, ["label"])
