"""Corpus jobs over a folder of Parquet tables; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcall.llm import class_lm, credentials, curriculum, exact_copies, licences, near_copies, packing, phrases, quality_classifier, quality_rules, repeated_lines
from heatcall.llm.words import WORD_PATTERN
from heatcall.sources import storage
from heatcall.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def id_remainder(divisor: int) -> Column:
    """Remainder of the CRC-32 of the identifier's text, which deals documents into folds."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(-1))


def fit_quality(docs: DataFrame, labels: DataFrame) -> quality_classifier.QualityModel:
    """A quality classifier fitted on the labelled documents outside fold 1 of 3."""
    known = labels.filter(id_remainder(3) != 1).select("doc_id", F.col("quality").alias("label"))
    return quality_classifier.fit(quality_classifier.sample_labelled(docs, known))


def number_of_words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality.

    The classifier learns from labelled documents outside fold 1 of 3.
    """
    docs = read(spark, data_dir, "documents")
    score = quality_classifier.quality_score(fit_quality(docs, read(spark, data_dir, "labels")))
    return docs.select("doc_id", (id_remainder(3) == 1).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document and whether it passes the quality rules."""
    good = read(spark, data_dir, "labels").filter("quality = 1")
    return quality_rules.check_rules(read(spark, data_dir, "documents"), good)


def exact_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each set of equal texts: the one with the largest id."""
    return exact_copies.find_copies(read(spark, data_dir, "documents"), keep="largest")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a training mixture uses, in order of first use."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", number_of_words().alias("size"))
    plan = curriculum.plan_mixture(docs, F.col("size"))
    first_use = F.get("positions", F.lit(0))
    return plan.orderBy(first_use, "row.doc_id").select("row.doc_id", "size", "source_size", "target", "taken", "positions")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document states, and where."""
    found = licences.find_licences()("text").alias("found")
    return read(spark, data_dir, "documents").select("doc_id", found).select("doc_id", "found.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the secrets in each document."""
    found = credentials.find_secrets(read(spark, data_dir, "documents"))
    counts = [credentials.count_kind("known", kind).alias(f"n_{name}") for kind, (name, *_) in enumerate(credentials.PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(credentials.written("known"), 256).alias("base_sha256"), credentials.written("secrets").alias("spans"))


def ranks_file() -> str:
    """The vocabulary's file of ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence and offset of every piece of every document."""
    return packing.pack_documents(read(spark, data_dir, "documents"), ranks_file())


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a class-based language model finds each document.

    It learns from the documents outside fold 0 of 10.
    """
    docs = read(spark, data_dir, "documents")
    scores = class_lm.score(docs, *class_lm.fit(docs.filter(id_remainder(10) != 0)))
    return scores.select("doc_id", (id_remainder(10) == 0).alias("held_out"), *scores.columns[1:])


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_copies.find_near_copies(read(spark, data_dir, "documents"))


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together best."""
    return phrases.collocations(read(spark, data_dir, "documents"))


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents have."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    common = repeated_lines.find_common_lines(docs, f"{storage.work_root(spark)}/lines/{storage.new_run_name()}")
    kept = repeated_lines.drop_common_lines(docs, common)
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
