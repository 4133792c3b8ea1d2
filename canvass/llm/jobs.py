"""Corpus jobs over a folder of tables, each a function of (spark, tables_dir) that returns a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm import exact_dedup, knn, language, minhash, mixing, packing, quality, repeats, secrets, simhash, token_records
from canvass.llm.common import fresh_folder, small_batches, tokenizer_path

KEEP_SCORE = 0.3
HOLD_OUT = 5


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def _held_out():
    """One document in HOLD_OUT, by a checksum of its id, is never used for learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLD_OUT == 0, F.lit(False))


def quality_model(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    """The quality classifier learnt from the labelled documents that are not held out."""
    labels = read(spark, tables_dir, "labels").where(~_held_out())
    return quality.fit(read(spark, tables_dir, "documents"), labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    model = quality_model(spark, tables_dir)
    docs = read(spark, tables_dir, "documents")
    return docs.select("doc_id", _held_out().alias("held_out"), quality.score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_SCORE).cast("int")
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have the same text, and which row of each group stays."""
    return exact_dedup.find_copies(read(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word SimHash fingerprints are linked by steps of at most 4 bits."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"), words=4, distance=4)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents mixed so that each source counts with the square root of its size."""
    return mixing.mix(read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_path())


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches among all embeddings for every fiftieth one."""
    return knn.nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as binary token records in a new folder, and what the files hold of each."""
    folder = fresh_folder(spark, "token-records")
    token_records.write_records(read(spark, tables_dir, "documents"), folder, tokenizer_path())
    return token_records.read_index(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "bytes")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, with a digest of the spans that known patterns find."""
    found = secrets.find_secrets(read(spark, tables_dir, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(number, secrets.PATTERNS), F.sha2(secrets.listed(known), 256).alias("base_sha256"),
        secrets.listed(F.col("secrets")).alias("spans"), number("random"),
    )


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page."""
    return language.identify(read(spark, tables_dir, "pages"), language.train(read(spark, tables_dir, "documents")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    return repeats.remove_repeats(read(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their pairs of neighbouring words."""
    return minhash.near_duplicates(read(spark, tables_dir, "documents"), words=2, percent=80)
