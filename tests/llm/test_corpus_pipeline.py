"""The stages from documents to token ids, on made-up documents."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from kitchenledger.llm import mixing


def test_mixing_keeps_every_document_when_file_splits_change(spark, tmp_path, monkeypatch):
    docs = [(i, f"{'soup' if i % 4 else 'pain'} number {i}", "en" if i % 4 else "fr") for i in range(80)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    def used():
        given = spark.read.parquet(f"{tmp_path}/documents.parquet")
        return Counter(r.doc_id for r in corpus_pipeline.mix_domains(spark, given, str(tmp_path)).collect())

    def mix_and_split(*args, mix=mixing.mix, **named):
        counts = mix(*args, **named)
        spark.conf.set("spark.sql.files.minPartitionNum", "4")  # as if more cores had joined
        return counts

    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        steady = used()
        monkeypatch.setattr(mixing, "mix", mix_and_split)
        assert set(steady) == set(range(80)) and used() == steady
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_mixing_repeats_documents_of_a_rare_language(spark, tmp_path):
    docs = [(i, f"{'pain' if i % 16 == 0 else 'soup'} number", "fr" if i % 16 == 0 else "en") for i in range(640)]
    given = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    spark.createDataFrame([(i, 1) for i in range(640)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    used = Counter(r.lang for r in corpus_pipeline.mix_domains(spark, given, str(tmp_path)).collect())
    assert used["en"] >= 600 and used["fr"] >= 150


def test_stages_keep_extra_columns_whose_names_they_use_themselves(spark, tmp_path):
    extra = ["copies", "row", "severity", "toxic", "n_lines", "n_dropped", "document", "kept", "a.b"]
    words = "soup bread salad rice beans fish lemon pepper onion garlic".split()
    docs = [(i, f"{words[i % 10]} {words[i // 10]} number {i}\nwith {words[i // 4]}", "en" if i % 4 else "fr",
             *[f"{c}{i}" for c in extra]) for i in range(40)]
    given = spark.createDataFrame(docs, ["doc_id", "text", "lang", *extra])
    spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, given, str(tmp_path))
        assert out.columns == given.columns, name
        assert {tuple(r) for r in out.collect()} == set(docs), name
