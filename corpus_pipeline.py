"""Prepare a corpus for training: from raw documents to piece ids.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but
the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import language, mixing, near_duplicates, personal_data, pieces, segmentation
from stationflow.session import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letter, which are in no language, and name the language of those without a label."""
    network = language.train(docs, F.col("lang") != language.UNKNOWN)
    if network is None:  # no labels to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    label = F.when(F.col("lang") != language.UNKNOWN, F.col("lang")).otherwise(F.col("lang_pred"))
    found = language.identify(docs, network).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", label).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share at least 80 percent of their five-word shingles, keep the smallest id."""
    # An id may be repeated, with the same text or another; null ids come last.
    keyed = docs.withColumn("row_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_key")))
    groups = near_duplicates.near_duplicate_groups(keyed, id_col="row_key")
    kept = groups.where("id = component_id").select(F.col("id").alias("row_key")).distinct()
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace e-mail and network addresses, card, phone, account and insurance numbers by their kind."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares of words."""
    mixed = mixing.mix_sources(docs).where("mix.copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn texts into piece ids, with the runner-up segmentations."""
    return segmentation.encode(docs.select("doc_id", "source", "lang", "text"), pieces.load_pieces()).drop("text")


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", mask_personal_data),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
