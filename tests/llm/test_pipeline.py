"""The corpus pipeline on rows with NULLs, repeats and clashing names."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_the_documents_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= 3 * rows, name


def test_run_packs_the_folder(spark, odd_dir):
    packed = corpus_pipeline.run(spark, odd_dir)
    assert packed.count() > 1000 and packed.where("length > 1024 or ids is null").count() == 0


def test_one_of_many_copies_keeps_its_lines(spark, odd_dir):
    """Documents made up for this test: twenty copies, near copies, and a line that all others share."""
    words = [f"word{i % 37} other{i}" for i in range(120)]
    text = "\n".join(" ".join(words[i:i + 10]) for i in range(0, 120, 10))
    near = [text.replace("word5 ", f"changed{i} ", 1) for i in range(15)]
    others = [f"All rights reserved\n{' '.join(f'own{i}x{j}' for j in range(50))}" for i in range(12)]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate([text] * 20 + near + others)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    lines = corpus_pipeline.drop_common_lines(spark, docs, odd_dir).checkpoint()
    assert {r.text for r in lines.where("doc_id < 20").collect()} == {text}
    assert all("reserved" not in r.text and r.text for r in lines.where("doc_id >= 35").collect())
    kept = corpus_pipeline.drop_near_duplicates(spark, lines, odd_dir).collect()
    assert sorted(r.doc_id for r in kept) == [0, *range(35, 47)]
