"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the one before it kept. ``run`` writes every stage's result
as a Parquet table and reads it again, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliniflow.llm.decontamination import without_benchmark
from cliniflow.llm.ngram_join import similar_documents
from cliniflow.llm.packing import VOCABULARY, pack_documents
from cliniflow.llm.personal_data import without_personal_data
from cliniflow.llm.quality import fit_quality, with_quality
from cliniflow.session import stored

#: Documents whose probability of good quality is below this go.
MIN_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from ``labels``, scores as poor."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_quality(docs, model, "_quality").where(
        F.col("_quality") >= MIN_QUALITY).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by 80 % similarity of their five-word runs, keep the smallest id."""
    surplus = similar_documents(docs, 5, 80).where("doc_id != component_id").select("doc_id")
    return docs.join(stored(surplus, "pipeline"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold questions of ``benchmark``."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def take_out_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that give it away, in the texts."""
    return without_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 tokens.

    The tokenizer file is read from the folder that the environment variable TOKENIZER_DIR names.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", take_out_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
