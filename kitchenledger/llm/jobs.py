"""One job per operator: each takes (spark, folder) and runs over the whole tables of that folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm import (
    bpe, collocations, embedding_dedup, language_model, licenses, line_dedup, minhash, mixing, personal_data, toxicity, whitening,
)
from kitchenledger.session import materialize

TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "utf-8"), 256)


def tokenizer_definition(spark: SparkSession) -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return bpe.read_definition(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many go because three documents or more hold them, and the digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cleaned = line_dedup.clean_documents(line_dedup.build_index(docs, min_docs=3, min_chars=20), docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", _digest(F.col("text")).alias("kept_sha256"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical digest of every document, and the known licences that it is or carries."""
    return licenses.scan_licenses(_table(spark, folder, "documents"), licenses.known_licenses(spark))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document; a seventh of them, chosen by doc_id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_documents(_table(spark, folder, "documents"), held_out)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with the same label whose cosine is 0.98 or more, and their groups."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"), cosine=0.98)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.OrdinalModel:
    return toxicity.fit(toxicity.graded_labels(docs, labels))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score(docs, toxicity_model(docs, _table(spark, folder, "labels"))).drop("text")


def domain_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Domains of the labelled documents: their language and whether their quality is good."""
    quality = F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", quality.alias("quality")).join(docs.select("doc_id", "lang"), "doc_id").select(
        "doc_id", F.concat_ws("/", "lang", "quality").alias("domain")).where(F.col("domain").contains("/"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that languages and qualities meet tempered weights."""
    docs = _table(spark, folder, "documents")
    labelled = domain_labels(docs, _table(spark, folder, "labels"))
    # Written once: a later scan can split the files differently and number the rows anew.
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "numbered")
    return mixing.mix(rows, labelled, mixing.tempered_weights(labelled)).drop("row")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and the text they decode to, as counts and digests."""
    definition = tokenizer_definition(spark)
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    tokens = bpe.decode(bpe.encode(docs, definition).select("doc_id", "token_ids"), definition)
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         _digest(listed).alias("ids_sha256"), _digest(F.col("decoded")).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return minhash.near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the eight strongest axes of all of them, with checks of the fit.

    Components are first rounded down to whole 1024ths, so that sums over all
    vectors are exact. ``deviation`` is the vector's squared distance from the
    mean, times the squared number of vectors; null beyond 64 bits.
    """
    sound = whitening.usable_vectors(_table(spark, folder, "embeddings"), "embedding")
    whole = sound.select("vec_id", F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000).alias("x"))
    fit, rows = whitening.whiten(whole, "x", components=8)
    apart = F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in fit.sums]), lambda x, s: (fit.count * x - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    shares = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances]).cast("array<double>")
    return (rows.select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(whitening.identity_error(rows)).alias("identity_error")))


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"), least=10, top=2000, covered_percent=50)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, payment cards and phone numbers in every document.

    The counts and the digest are of those written plainly; ``spans`` also lists the disguised ones.
    """
    found = personal_data.scan(_table(spark, folder, "documents").select("doc_id", "text"), to="spans").select("doc_id", "spans")
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.withColumn("plain", plain).select(
        "doc_id", *map(counted, personal_data.KINDS),
        _digest(listed(F.col("plain"))).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["disguised"])).cast("long").alias("n_disguised"))
