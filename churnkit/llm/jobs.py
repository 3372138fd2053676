"""Jobs over a folder of corpus tables: each runs one operator over a whole table and sums up its result.

Digests (CRC-32, SHA-256) stand for token ids and texts, so that results of two runs can be
compared without keeping either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import (
    near_duplicates, packing, page_text, passages, personal_data, phrase_index, quality, token_files, toxicity, vector_search,
)
from churnkit.llm.storage import new_folder
from churnkit.llm.tokens import BYTE_VOCABULARY, WORD_VOCABULARY, vocabulary


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: the text of its article."""
    text = page_text.extract_main_text("html").alias("text")
    return corpus_table(spark, tables_dir, "pages").select("page_id", "url", text).withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of exact spans by kind, their digest, and all spans as kind:start:end."""
    docs = corpus_table(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(personal_data.train_span_classifier(docs))
    rows = docs.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")

    def counted(kind: str):
        return F.size(F.filter("exact", lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: str):
        return F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)))

    return rows.select("doc_id", *map(counted, ("email", "ip", "card", "phone")),
                       F.sha2(written("exact"), 256).alias("base_sha256"), written("spans").alias("spans"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: toxicity score; labels of a quarter of the documents, by a checksum of their id, are held out."""
    docs = corpus_table(spark, tables_dir, "documents")
    held_out = (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2).alias("held_out")
    labels = corpus_table(spark, tables_dir, "labels").where(~held_out)
    sample = toxicity.labelled_sample(docs, labels)
    scored = toxicity.toxicity(toxicity.fit_tagger(sample.text, sample.toxic.to_numpy()))
    rows = docs.select("doc_id", held_out, scored("text").alias("found")).select("doc_id", "held_out", "found.*")
    return rows.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic_words")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words inside 13-word passages of benchmark items, and whether they are a twentieth of it."""
    found = phrase_index.benchmark_overlap(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its group by two-word shingles at 80 % similarity; the group's smallest doc_id is kept."""
    found = near_duplicates.near_duplicates(corpus_table(spark, tables_dir, "documents"), near_duplicates.Similarity(width=2))
    return found.select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document: its place in a training sequence of at most 4096 tokens."""
    pieces = packing.pack_documents(corpus_table(spark, tables_dir, "documents"), vocabulary(WORD_VOCABULARY), end_id=1)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: repetition counts, distances from the corpus' languages, and whether it is kept."""
    docs = corpus_table(spark, tables_dir, "documents")
    measures = quality.quality_measures(quality.language_references(docs))
    return docs.select("doc_id", measures("text", "lang").alias("measures")).select("doc_id", "measures.*")


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as directly addressable token files, and sum up what is read back per document."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(corpus_table(spark, tables_dir, "documents"), path, vocabulary(BYTE_VOCABULARY), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: what is left without 50-word passages of earlier documents."""
    found = passages.remove_repeated_passages(corpus_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def most_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector, by id, with all others."""
    return vector_search.top_inner_products(corpus_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
