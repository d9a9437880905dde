"""The jobs of this package as functions of (spark, folder), over the folder's tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm import (
    corpus_rules,
    licenses,
    mixing,
    neighbours,
    packing,
    parity_join,
    personal_data,
    quality,
    repeats,
    secrets,
    url_filter,
    vector_search,
    whitening,
)
from claimlake.llm.expressions import span_counts, span_text

ACCEPTED_SCORE = 0.3


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens: a row per piece, with a checksum of its ids."""
    packed = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and positions by kind."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken")).drop("text")
    counts = span_counts(F.col("secrets"), secrets.KINDS)
    digest = F.sha2(span_text(F.col("secrets"), secrets.KINDS, secrets.KINDS[:3]), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, span_text(F.col("secrets"), secrets.KINDS, secrets.KINDS).alias("spans"))


def held_out(id_column: str = "doc_id"):
    """A fifth of all ids, by checksum, that quality models never learn from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def quality_model(spark: SparkSession, folder: str) -> quality.FactorisationMachine:
    labels = table(spark, folder, "labels").where(~held_out())
    return quality.train(table(spark, folder, "documents"), labels)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, from a model learned on labelled documents that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    scored = quality.score(docs, quality_model(spark, folder))
    accepted = (F.col("score") >= ACCEPTED_SCORE).cast("int")
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", accepted.alias("predicted"))


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with set source weights takes."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, named by its smallest id."""
    return parity_join.near_duplicates(table(spark, folder, "documents"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule counts and verdict; documents labelled good are the trusted ones."""
    trusted = table(spark, folder, "labels").where("quality = 1")
    return corpus_rules.judge_texts(table(spark, folder, "documents"), trusted)


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL allowed or blocked, by rule or by the character models."""
    return url_filter.judge_urls(table(spark, folder, "pages"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector, among all others."""
    return vector_search.top_inner_products(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def scan_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and positions by kind."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    counts = span_counts(F.col("spans"), personal_data.KINDS)
    text = lambda kinds: span_text(F.col("spans"), personal_data.KINDS, kinds)
    return found.select("doc_id", *counts, F.sha2(text(personal_data.KINDS[:4]), 256).alias("base_sha256"), text(personal_data.KINDS).alias("spans"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document, with their positions and matched share."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's whitened components, up to 32."""
    whitened = whitening.whiten(table(spark, folder, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vector, among all others."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def describe_runs(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, its longest one, and checksums of all runs and of the text without repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period, r.start, r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = repeats.find_runs(docs).withColumns({"best": longest, "lines": F.array_join(lines, "")})
    start, length, period = F.col("best.start"), F.col("best.length"), F.col("best.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
