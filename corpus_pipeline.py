"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  All but the last
return documents with the columns that they were given, and ``run`` writes every result
before the next stage reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.near_duplicates import Similarity, near_duplicates
from churnkit.llm.packing import pack_documents
from churnkit.llm.personal_data import redact_personal_data, train_span_classifier
from churnkit.llm.phrase_index import benchmark_overlap
from churnkit.llm.quality import language_references, quality_measures
from churnkit.llm.storage import stored
from churnkit.llm.tokens import WORD_VOCABULARY, vocabulary


def _without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't listed; those without an id stay."""
    return docs.join(unwanted.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; a null text has no words, so it doesn't."""
    measures = quality_measures(language_references(docs))
    verdict = "_".join(["verdict", *docs.columns])  # no input column has this name
    return docs.withColumn(verdict, measures("text", "lang")).where(F.col(verdict).kept).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document, by doc_id, of each group of near duplicates.  Rows that share a doc_id stay or go together."""
    groups = near_duplicates(docs, Similarity(width=2))
    return _without(docs, groups.where("doc_id <> component_id"))


def drop_benchmark_overlap(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    overlap = benchmark_overlap(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _without(docs, overlap.where("n_hit > 0 AND 20 * n_hit >= n_words"))


def redact_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars, if given, counted anew."""
    out = docs.withColumn("text", redact_personal_data(train_span_classifier(docs))("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every piece of a document, with its place in a training sequence."""
    return pack_documents(docs, vocabulary(WORD_VOCABULARY), end_id=1)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_overlap),
    ("personal data", redact_documents),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
