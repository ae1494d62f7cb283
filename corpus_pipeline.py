"""Prepares a document table for language-model training, stage by stage.

Every stage reads all that the one before it kept and returns documents again;
the last one returns token ids. ``run`` writes each stage's result to the
session's shared folder before the next one starts, so a lost executor repeats
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm import language, mixing, pieces, secret_scan, simhash
from loupe.llm.queries import cycled_weights, documents, piece_model, word_count
from loupe.session import scratch


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and those that no language fits with a score of one half.

    Where no document names its language there is nothing to learn from, and all texts with a letter stay.
    """
    net = language.learn_languages(docs)
    if net is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(docs, net)
    return found.filter((F.col("lang_pred") != "und") & (F.col("score") >= 0.5)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    first = simhash.near_duplicates(docs).filter(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every secret by its kind; all documents stay."""
    masked = secret_scan.find_secrets(docs).withColumn("text", secret_scan.mask_spans(F.col("text"), F.col("spans")))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents until the sources stand to each other as their weights, or are used three times.

    No source falls below its own size. A document comes as often as the mix takes it, under the same id.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    uses = mixing.whole_documents(sized, cycled_weights(docs)).withColumnRenamed("uses", "_uses")
    return docs.join(uses, "doc_id").select(
        *docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("_uses")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, ended by the end id."""
    encoded = pieces.encode_and_decode(docs, piece_model(), keep=["doc_id", "lang", "source"])
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the result of the last."""
    docs, tables = documents(spark, sf_dir), scratch(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = tables.write(stage(spark, docs, sf_dir), f"stage_{number}")
    return docs
