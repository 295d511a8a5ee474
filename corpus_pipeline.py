"""A text corpus made ready for training, stage by stage.

Poor documents go, one document of each near-duplicate group stays, benchmark
passages are cut, personal data is masked, and what is left gets its place in
training sequences. Each stage reads the stored result of the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm.decontamination import decontaminate
from retentia.llm.near_duplicates import keep_one_of_each_group
from retentia.llm.packing import pack_documents
from retentia.llm.personal_data import mask_personal_data
from retentia.llm.quality_model import drop_poor_documents
from retentia.llm.tables import read_corpus, written


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the text after a stage that changes it."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from ``labels``, accepts."""
    return drop_poor_documents(docs, read_corpus(spark, sf_dir, "labels"))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share with ``benchmark``."""
    return _measured(decontaminate(docs, read_corpus(spark, sf_dir, "benchmark")))


def personal_data_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _measured(mask_personal_data(docs))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("SimHash near-dedup", simhash_near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data masking", personal_data_masking),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
