"""From raw documents to training tokens, stage by stage.

Each stage takes (spark, docs, data folder) and returns the documents it leaves;
``run`` writes every stage's result to the shared folder before the next one
reads it, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiorisk.llm import bpe, mixing, nearcopies, passages, toxicity
from cardiorisk.session import written

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxicity limit, by a lexicon learned from the table ``labels``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    score = toxicity.score_with(spark, toxicity.fit(docs, labels))
    return docs.where(score(F.col("text")) < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return nearcopies.one_of_each(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; ``n_chars`` follows the text."""
    return passages.without_passages(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned, so that each source has its target share of words."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    encoder = bpe.Encoder.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.tokenize(docs, encoder, readable=True).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_passages),
    ("source mixing", mix),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
