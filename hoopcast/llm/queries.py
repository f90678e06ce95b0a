"""Each operator applied to a whole table: functions of (spark, folder) -> DataFrame.

``folder`` holds the tables as Parquet: ``documents`` (``doc_id``, ``text``,
``source``, ...), ``labels`` (``doc_id``, ``quality``, ``toxic``) and
``embeddings`` (``vec_id``, ``embedding``). The results identify rows by id and
describe texts and token ids by sizes and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.llm import (embedding_pairs, graph_search, line_dedup, mixing, packing, pseudonyms, quality,
                          secret_scan, simhash, token_alignment, toxicity, wavelet, whitening)
from hoopcast.llm.work_tables import WorkTables

ARRIVALS = 4
PSEUDONYM_KEY = "spark.hoopcast.pseudonymKey"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def private_values_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms for personal numbers, dates and addresses.

    The key comes from the session's ``spark.hoopcast.pseudonymKey``; without
    one, the pseudonyms are repeatable but protect nothing.
    """
    key = spark.conf.get(PSEUDONYM_KEY, "no key set")
    return pseudonyms.pseudonymize(_table(spark, folder, "documents"), key)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it is worth keeping."""
    found = quality.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return graph_search.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document packed for training, with its ids' checksum."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "bucket")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, stored as wavelet matrices and read back."""
    path = f"{WorkTables(spark, 'wavelet').root}/index"
    wavelet.write_index(_table(spark, folder, "documents"), path)
    index = spark.read.schema(wavelet.INDEX).parquet(path)
    found = wavelet.read_documents(index).select(
        "doc_id", "part", "shard", "shard_start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return found.join(wavelet.shard_starts(index), ["part", "shard"]).select(
        "doc_id", (F.col("start_of_shard") + F.col("shard_start")).alias("start"),
        "n_tokens", "ids_crc32")


def _labelled_findings(spark: SparkSession, folder: str, tables: WorkTables) -> DataFrame:
    """Credential candidates of the labelled texts, 1 for real ones."""
    texts = _table(spark, folder, "credential_texts").select(F.col("text_id").alias("doc_id"), "text")
    verdicts = _table(spark, folder, "credential_verdicts").withColumnRenamed("text_id", "doc_id")
    return tables.write(secret_scan.labelled(secret_scan.candidates(texts), verdicts), "labelled")


def credentials_found(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential candidate in the documents, judged by a forest.

    It learns from ``credential_texts`` and their ``credential_verdicts``.
    """
    docs, tables = _table(spark, folder, "documents"), WorkTables(spark, "findings")
    dictionary = secret_scan.common_words(docs)
    model = secret_scan.train_filter(_labelled_findings(spark, folder, tables), dictionary)
    return secret_scan.scan_secrets(secret_scan.candidates(docs), dictionary, model)


def credential_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the secret scan on labelled texts, as one row.

    Texts are dealt into five parts by their id, and each part is judged by a
    forest that learned from the other four.
    """
    findings = _labelled_findings(spark, folder, WorkTables(spark, "accuracy"))
    texts = _table(spark, folder, "credential_texts")
    dictionary = secret_scan.common_words(texts)
    part, found = F.pmod(F.col("doc_id"), F.lit(5)), None
    for held_out in range(5):
        model = secret_scan.train_filter(findings.where(part != held_out), dictionary)
        own = secret_scan.judged(findings.where(part == held_out), dictionary, model).where("score > 0.5")
        found = own if found is None else found.unionByName(own)
    reported = found.groupBy("doc_id", "candidate").agg(F.max("label").alias("label"))
    real = (_table(spark, folder, "credential_verdicts").join(texts, "text_id")
            .where("is_real and candidate <> '' and contains(text, candidate)")
            .select("text_id", "candidate").distinct().agg(F.count(F.lit(1)).alias("n_real")))
    counts = reported.agg(F.count(F.lit(1)).alias("n_found"), F.count_if(F.col("label") == 1).alias("n_correct"))
    share = lambda divisor: F.try_divide(F.col("n_correct").cast("double"), F.col(divisor))
    # Both sides are one row.
    return (real.crossJoin(counts).withColumn("precision", share("n_found")).withColumn("recall", share("n_real"))
            .select("n_real", "n_found", "n_correct", "precision", "recall"))


def lines_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more documents share.

    The table's files, in order of name, are added in up to four batches.
    """
    docs = _table(spark, folder, "documents")
    files = sorted(docs.inputFiles())
    size = -(-len(files) // ARRIVALS)
    batches = [spark.read.schema(docs.schema).parquet(*files[i:i + size])
               for i in range(0, len(files), size)]
    return line_dedup.dedup_lines(batches, docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of sources by weight takes from each document."""
    return mixing.mix(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "passes")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of each document, by SimHash fingerprint."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                        .alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's first four whitened components, one row for each."""
    vectors = _table(spark, folder, "embeddings")
    found = whitening.whiten(vectors, whitening.fit_whitening(vectors))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("position", "at")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("position") + 1).alias("component"), "n", "deviation",
        "at.whitened", "at.explained", "identity_error")


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of the same label with a cosine of 0.98 or more, by group."""
    return embedding_pairs.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens correspond in each document."""
    found = token_alignment.align(_table(spark, folder, "documents"), token_alignment.read_pair())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    stored = WorkTables(spark, "alignment").write(
        found.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"), "aligned")
    return token_alignment.rate_links(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
