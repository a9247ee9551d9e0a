"""From raw documents to token ids in five stages; each works on what the one before it kept.

A stage takes (spark, docs, folder) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm import bpe, jobs, line_dedup, minhash, mixing, toxicity
from kitchenledger.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose expected severity of toxicity is low."""
    model = jobs.toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score(docs.select("text", _whole(docs)), model).where(~F.col("toxic")).select("document.*")


def _whole(docs: DataFrame) -> Column:
    """All columns of a document as one, so that none clashes with those that a stage adds."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that three or more of them share, but for one copy of each.

    Where documents have a column ``n_chars``, it is the length of the text that is left.
    """
    texts = docs.select("doc_id", "text", _whole(docs.drop("text")))
    cleaned = line_dedup.clean_documents(line_dedup.build_index(docs.select("doc_id", "text")), texts)
    changed = {"text": F.col("text"), "n_chars": F.length("text")}
    return cleaned.select(*[changed.get(f.name, F.col("document")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id."""
    others = minhash.near_duplicates(docs.select("doc_id", "text")).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*[docs[f"`{c}`"] for c in docs.columns])


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document once, and some of the rarer languages and qualities again to meet tempered weights."""
    labelled = jobs.domain_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    # Written once: a later scan can split the files differently and number the rows anew.
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), _whole(docs)), "numbered")
    texts = rows.select("row", "document.doc_id", "document.text")
    counts = mixing.mix(texts, labelled, mixing.tempered_weights(labelled), least=1.0)
    return (rows.join(counts.select("row", "copies"), "row")
            .select("document", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1))))).select("document.*"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with whether they decode to its text."""
    definition = jobs.tokenizer_definition(spark)
    tokens = bpe.decode(bpe.encode(docs, definition), definition)
    return tokens.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"),
                         (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_domains),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
