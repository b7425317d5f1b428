"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)``, where ``docs`` is
what the step before has kept and ``folder`` holds the corpus tables.  All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm.jobs import tokenizer_file
from thermoflow.llm.language import fit_language_model
from thermoflow.llm.near_dedup import drop_near_duplicates
from thermoflow.llm.packing import pack_documents
from thermoflow.llm.quality import fit_quality_model
from thermoflow.llm.secrets import mask_secrets
from thermoflow.llm.tables import corpus_table, written


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents written in a language that the labelled ones teach.

    Texts that are null or have no letter, and texts unlike all known languages, go.
    """
    model = fit_language_model(docs)
    return docs.where(model.predict(F.col("text"))["accepted"])


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality model, learned from the labels, scores 0.5 or more."""
    model = fit_quality_model(docs, corpus_table(spark, folder, "labels"))
    return docs.where(model.score(F.col("text")) >= 0.5)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask; all documents stay."""
    return mask_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokenised documents in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_languages),
    ("quality classifier", good_quality),
    ("near-duplicate removal", one_of_each),
    ("secret masking", without_secrets),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; every stage's result is stored before the next."""
    docs = corpus_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "pipeline")
    return STAGES[-1][1](spark, docs, folder)
