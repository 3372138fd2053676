"""The stages from documents to sequences, on documents made up for the tests."""

import corpus_pipeline as pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string, verdict string, component_id long"


def prose(seed, n=120):
    draw = np.random.default_rng(seed)
    return " ".join(draw.choice([f"word{k}" for k in range(3000)], n)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good texts, a near copy, a benchmark passage, an address, junk, and odd rows."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {k: prose(k) for k in range(1, 9)}
    texts |= {10: texts[1] + " end", 11: prose(50, 20), 12: texts[2][:300] + " mail a.b@mail.example now " + prose(12), 13: "buy now " * 60,
              14: None, 15: "", 16: " \n"}
    rows = [(key, text, "en", "web", len(text or ""), "x", None, -1) for key, text in texts.items()]
    rows += [rows[2], (None, prose(60), None, None, None, None, None, None)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", prose(50, 20)), ("b2", None), (None, "")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(frame):
    return sorted((row.doc_id for row in frame.select("doc_id").collect()), key=lambda x: (x is None, x))


def test_each_stage_does_its_part(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    good = pipeline.keep_good_quality(spark, docs, tables).checkpoint()
    assert ids(good) == [1, 2, 3, 3, 4, 5, 6, 7, 8, 10, 11, 12, None]
    unique = pipeline.keep_one_of_near_duplicates(spark, good, tables).checkpoint()
    assert set(ids(unique)) == {1, 2, 3, 4, 5, 6, 7, 8, 11, 12, None}
    clean = pipeline.drop_benchmark_overlap(spark, unique, tables).checkpoint()
    assert set(ids(clean)) == set(ids(unique)) - {11}
    safe = pipeline.redact_documents(spark, clean, tables).checkpoint()
    assert good.schema.names == unique.columns == clean.columns == safe.columns == docs.columns
    assert ids(safe) == ids(clean)
    row = safe.where("doc_id = 12").first()
    assert "[EMAIL]" in row.text and "@" not in row.text and row.n_chars == len(row.text)
    changed = safe.join(docs.select("doc_id", F.col("text").alias("old")), "doc_id").where("text <> old AND doc_id <> 12")
    assert changed.count() == 0
    packed = pipeline.pack_sequences(spark, safe, tables)
    assert set(ids(packed)) == set(ids(safe)) and packed.where("length(ids) <> 4 * length").count() == 0


def test_empty_tables_pass_all_stages(spark, tables):
    docs = spark.createDataFrame([], DOCUMENTS)
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.count() == 0
