"""The corpus operators applied to whole tables, one function of (spark, data folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiorisk.llm import bpe, collocations, innersearch, language, mixing, nearcopies, packing, passages, quality, toxicity, warc
from cardiorisk.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(path: str | None) -> str:
    """A vocabulary file with word ends; by default that of the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _part(key: str, parts: int) -> Column:
    """The part a key falls in: the checksum of its decimal text, modulo ``parts``."""
    return F.crc32(F.col(key).cast("string")) % parts


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: a toxicity score and a verdict.  A third of the labels is held out."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    score = toxicity.score_with(spark, toxicity.fit(docs, labels.where(_part("doc_id", 3) != 1)))
    scored = docs.select("doc_id", (_part("doc_id", 3) == 1).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def identify_languages(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: its predicted language.  A fifth of the documents is held out of the fit."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit(docs.where(_part("doc_id", 5) != 0), _vocabulary(vocabulary))
    found = docs.select("doc_id", (_part("doc_id", 5) == 0).alias("held_out"), language.identify_with(spark, model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def encode_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of the text decoded from them."""
    encoder = bpe.Encoder.from_file(_vocabulary(vocabulary))
    return bpe.tokenize(_table(spark, data_dir, "documents").select("doc_id", "text"), encoder).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words the mix takes."""
    mixed = mixing.with_copies(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its quality measures, whether it fails the base rules, and whether it is kept."""
    return quality.judge(_table(spark, data_dir, "documents"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the first document of its group of near copies; its own, if there is none."""
    return nearcopies.near_copies(_table(spark, data_dir, "documents"))


def remove_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its text without passages that an earlier document has, and what was removed."""
    return passages.without_passages(_table(spark, data_dir, "documents")).select("doc_id", "text", "removed")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hundredth vector: the ten others with the highest whole-number inner product."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", innersearch.whole_weights(F.col("embedding")).alias("weights"))
    return innersearch.top_matches(vectors, vectors.where("vec_id % 100 = 0"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as web archives, then tells what each page's record holds, as read back."""
    path = scratch_path(spark, "warc")
    warc.write_pages(_table(spark, data_dir, "pages").select("page_id", "url", F.col("html").alias("payload")), path)
    page = lambda uri: F.try_to_number(F.regexp_extract(uri, r"^<urn:x-page:(-?\d+)>$", 1), F.lit("S9999999999999999999")).cast("long")
    return warc.Archive(spark, path).records().select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "target_uri"
    )


def pack_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per piece of a document: the training sequence that holds it, and where."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), _vocabulary(vocabulary))
    return packing.pack(pieces, ["doc_id", "piece", "ids_crc32"])


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: the 2000 phrases whose words occur together far more often than apart."""
    docs = _table(spark, data_dir, "documents")
    return collocations.top_phrases(collocations.phrases(docs), 2000)
