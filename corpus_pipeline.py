"""From raw documents to packed training sequences, in five stages.

Each stage reads the Parquet table that the stage before has written, so a stopped
run loses at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcall.llm import curriculum, exact_copies, near_copies, packing, quality_classifier, queries
from heatcall.sources.storage import new_run_name, work_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds likelier bad than good."""
    score = quality_classifier.quality_score(queries.fit_quality(docs, queries.read(spark, sf_dir, "labels")))
    return docs.filter(score("text") >= 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of each set of equal texts."""
    return exact_copies.drop_copies(docs, keep="largest")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their shares, in training order."""
    return curriculum.in_training_order(curriculum.plan_mixture(docs, queries.number_of_words()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece of every document, and its place in a sequence.

    The files of the documents, by name, are in training order; so are the sequences.
    """
    file = F.substring_index(F.input_file_name(), "/", -1)
    return packing.pack_documents(docs, queries.ranks_file(), with_ids=True, part=file)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_near_copy),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; tables go to the shared work folder."""
    folder = f"{work_root(spark)}/corpus/{new_run_name()}"
    docs = queries.read(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
