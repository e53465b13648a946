"""Corpus pipeline: from raw documents to token ids for training.

    python corpus_pipeline.py /data/corpus /data/tokens

Toxic and poor documents go, one document of each group of near duplicates
stays, documents with benchmark passages go, and the rest is encoded.  Each
stage reads the Parquet that the stage before it wrote.  Ids may repeat or be
null: rows are told apart by their place in the stored files.
"""

from __future__ import annotations

import os
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm import decontaminate, jobs, ngram_join, ordinal_quality, toxicity, unigram_tokens
from voltlake.session import materialize, warehouse


def _packed(docs: DataFrame) -> DataFrame:
    """Whole rows beside their text, so that a score cannot clash with a column."""
    return docs.select(F.struct("*").alias("row"), "text")


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``_row``, the same at every read: the id, then a hash of the row's place in the stored files."""
    return docs.withColumn("_row", F.struct("doc_id", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")))


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Drop the ``rows`` from keyed documents, and the key from the others."""
    return docs.join(ngram_join.few(materialize(rows.distinct())), "_row", "left_anti").drop("_row")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity classifier does not reject."""
    model = jobs.toxicity_model(docs, jobs.read(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(_packed(docs), model, keep=["row"]).where("predicted = 0").select("row.*")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely than not of acceptable quality."""
    model = jobs.quality_model(docs, jobs.read(spark, sf_dir, "labels"))
    return ordinal_quality.grade_documents(_packed(docs), model, at_least=1, keep=["row"]) \
        .where(jobs.selected(F.col("tail"))).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, with the smallest id, of each group of similar documents."""
    docs = _keyed(docs)
    groups = ngram_join.similar_documents(docs, key="_row", size=5, percent=80)
    return _without(docs, groups.where("not (_row <=> component_id)").select("_row"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without benchmark passages."""
    docs = _keyed(docs)
    leaks = decontaminate.search_benchmark(docs, jobs.read(spark, sf_dir, "benchmark"), key="_row")
    return _without(docs, leaks.select("_row"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    vocabulary = unigram_tokens.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    return unigram_tokens.encode_documents(docs, vocabulary, keep=["doc_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the token ids."""
    folder = warehouse(spark, None, "corpus", uuid.uuid4().hex)
    docs = jobs.read(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        out = stage(spark, docs, sf_dir)
        out.write.parquet(path)
        docs = spark.read.schema(out.schema).parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
