"""Ready-made corpus jobs: (spark, folder of tables) -> one result row per document or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm.bpe_trie import encode_text
from thermoflow.llm.clustering import cluster_vectors
from thermoflow.llm.fingerprints import splice_fingerprints
from thermoflow.llm.language import fit_language_model
from thermoflow.llm.near_dedup import near_duplicates
from thermoflow.llm.neighbours import nearest_neighbours
from thermoflow.llm.packing import pack_documents
from thermoflow.llm.pii import KINDS, fit_shape_crf, label_by_patterns
from thermoflow.llm.quality import fit_quality_model
from thermoflow.llm.secrets import BASE_RULES, find_secrets, written_out
from thermoflow.llm.tables import corpus_table
from thermoflow.llm.token_counts import count_tokens
from thermoflow.llm.toxicity import fit_toxicity_model
from thermoflow.llm.whitening import whiten_vectors


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a document belongs to the part kept away from training."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(parts)) == part


def base_digests(spans: str, kinds: list[str]) -> list[Column]:
    """Counts per kind, the digest of the kinds' spans, and all spans written out."""

    def of(*names: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*names))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds]
    return [*counts, F.sha2(written_out(of(*kinds)), 256).alias("base_sha256"), written_out(F.col(spans)).alias("spans")]


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate group over 4-word shingles, similarity 0.8."""
    return near_duplicates(corpus_table(spark, folder, "documents"), shingle_words=4)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of at most 2048 tokens."""
    return pack_documents(corpus_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest for the base rules, spans for all."""
    found = find_secrets(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *base_digests("secrets", [r.kind for r in BASE_RULES]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the documents."""
    docs = corpus_table(spark, folder, "documents")
    model = fit_language_model(docs.where(~held_out("doc_id", 4, 2)))
    found = docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), model.predict(F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"), F.col("p.accepted").alias("accepted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs = corpus_table(spark, folder, "documents")
    model = fit_quality_model(docs, corpus_table(spark, folder, "labels").where(~held_out("doc_id", 3, 1)))
    scored = docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest for the patterns, spans for all.

    The tagger is trained on documents that the patterns have labelled.  Its additions are in
    ``spans`` only, with kinds that start with ``like_``.
    """
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_shape_crf(label_by_patterns(docs))
    found = docs.select("doc_id", model.find(F.col("text")).alias("found"))
    return found.select("doc_id", *base_digests("found", KINDS))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it has more than 4096 tokens."""
    docs = corpus_table(spark, folder, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its text spliced with the next document's."""
    return splice_fingerprints(corpus_table(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    docs = corpus_table(spark, folder, "documents")
    encoded = docs.select("doc_id", encode_text(F.col("text"), tokenizer_file("word_bpe_49k.json")).alias("e"))
    return encoded.select(
        "doc_id",
        (F.octet_length("e.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("e.ids", 256).alias("ids_sha256"),
        F.sha2("e.decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and offending sentences of every document, learned from three quarters of the labels."""
    docs = corpus_table(spark, folder, "documents")
    model = fit_toxicity_model(docs, corpus_table(spark, folder, "labels").where(~held_out("doc_id", 4, 2)))
    judged = docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), model.judge(F.col("text")).alias("j"))
    scored = judged.select("doc_id", "held_out", F.col("j.score").alias("score"), F.col("j.offending").alias("offending"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "offending")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every 64-dimensional embedding after three rounds around 16 centroids."""
    return cluster_vectors(corpus_table(spark, folder, "embeddings"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 leading whitened components of every embedding."""
    return whiten_vectors(corpus_table(spark, folder, "embeddings"))
