"""Jobs of the text operators over stored tables, each ``(spark, root) -> DataFrame``.

``root`` holds the tables ``documents``, ``labels``, ``pages``, ``benchmark``
and ``conversations`` as Parquet.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm import (
    capture_index,
    decontaminate,
    fill_middle,
    fingerprint_groups,
    html_text,
    language_id,
    ngram_join,
    ordinal_quality,
    quality_rules,
    toxicity,
    unigram_tokens,
)
from voltlake.llm.samples import in_fold, labelled_sample
from voltlake.session import warehouse

SAMPLE_PER_CLASS = 3000  # training documents of each label value
GRADED_PER_CLASS = 1500  # training documents of each grade
SAMPLE_TEXT_BYTES = 30_000  # longer documents are scored but not trained on
VOCABULARY = "piece_bpe_32k.model"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel | None:
    """A toxicity classifier learned from two thirds of the labelled documents."""
    sample = labelled_sample(docs, labels.where(~in_fold("doc_id", 3, 1)), "toxic", (0, 1), SAMPLE_PER_CLASS, SAMPLE_TEXT_BYTES)
    return toxicity.train_toxicity(sample)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity; ``held_out`` marks those never learned from."""
    docs = read(spark, root, "documents")
    model = toxicity_model(docs, read(spark, root, "labels"))
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]) \
        .select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_doubled_words", "n_repeat_words",
        "base_failed", "kept", "distance")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC, index the captures, and read every page back through the index."""
    folder = warehouse(spark, None, "captures", uuid.uuid4().hex)
    pages = read(spark, root, "pages")
    index = capture_index.build_index(capture_index.write_archives(pages, folder), folder)
    return capture_index.look_up(pages.select("url", "page_id"), index, folder).drop("payload")


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document and decode it again; ``restored`` tells whether its text came back exactly.

    ``vocabulary`` defaults to a model file in the folder TOKENIZER_DIR.  A null text comes back empty.
    """
    pieces = unigram_tokens.load_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = read(spark, root, "documents").select("doc_id", "text", F.col("text").alias("original"))
    encoded = unigram_tokens.encode_documents(docs, pieces, keep=["doc_id", "original"])
    decoded = unigram_tokens.decode_documents(encoded, pieces, keep=encoded.columns)
    return decoded.select("doc_id", "tokens", "n_tokens", (F.col("text") == F.coalesce("original", F.lit(""))).alias("restored"))


def quality_model(docs: DataFrame, labels: DataFrame) -> ordinal_quality.OrdinalModel | None:
    """An ordinal model of three grades: 0 poor, 1 good text but toxic, 2 good."""
    graded = labels.where("quality is not null").select(
        "doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2).alias("grade"))
    return ordinal_quality.train_ordinal(labelled_sample(docs, graded, "grade", (0, 1, 2), GRADED_PER_CLASS, SAMPLE_TEXT_BYTES))


def selected(tail):
    """Whether a document is more likely than not of grade 1 or better; without a model all are."""
    return F.coalesce(tail >= 0.5, F.lit(True))


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, the probability of grade 1 or better, and the selection by it."""
    docs = read(spark, root, "documents")
    model = quality_model(docs, read(spark, root, "labels"))
    return ordinal_quality.grade_documents(docs, model, at_least=1, keep=["doc_id"]).withColumn("selected", selected(F.col("tail")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read(spark, root, "pages"), keep=["page_id"])


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share 90 % or more of their three-word shingles."""
    return ngram_join.similar_documents(read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return decontaminate.search_benchmark(read(spark, root, "documents"), read(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; ``held_out`` marks those never learned from."""
    docs = read(spark, root, "documents")
    profiles = language_id.learn_profiles(docs.where(~in_fold("doc_id", 4, 2)))
    return language_id.identify(docs, profiles, keep=["doc_id"]) \
        .select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def fingerprint_components(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most two bits."""
    return fingerprint_groups.group_documents(read(spark, root, "documents"))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange every document for filling in the middle, and rebuild its text from the output."""
    pieces = fill_middle.output_pieces(read(spark, root, "documents"))
    return fill_middle.verify_outputs(pieces).drop("version").select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
