"""The text jobs over a folder of tables: each reads ``documents.parquet`` whole and derives its report columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loupe.llm import (
    chat, collocations, fingerprints, language, manifest, mixing, packing, personal_data, pieces, quality, secret_scan, simhash,
    token_counts,
)
from loupe.llm.batches import WORD
from loupe.session import cut_lineage


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def piece_model() -> str:
    """The piece model in the tokenizer folder that ``TOKENIZER_DIR`` names in every Python process."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def hex_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and decoded text of every document, as counts and digests."""
    encoded = pieces.encode_and_decode(documents(spark, data_dir), piece_model(), keep=["doc_id"])
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        hex_digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        hex_digest(F.col("decoded")).alias("decoded_sha256"),
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    sized = documents(spark, data_dir).select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return token_counts.count_tokens(sized, piece_model(), keep=["doc_id", "n_bytes"])


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans."""
    of_kind = lambda *names: F.filter("spans", lambda s: s["kind"].isin(*names))
    return found.select(
        "doc_id", *[F.size(of_kind(k)).cast("bigint").alias(f"n_{k}") for k in kinds],
        hex_digest(span_list(of_kind(*kinds))).alias("base_sha256"), span_list(F.col("spans")).alias("spans"),
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return span_report(secret_scan.find_secrets(documents(spark, data_dir), keep=["doc_id"]), secret_scan.BASE_KINDS)


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return span_report(personal_data.find_personal_data(documents(spark, data_dir), keep=["doc_id"]), personal_data.BASE_KINDS)


def conversation_report(rows: DataFrame) -> DataFrame:
    """Formats conversations and reports what can be read back from the formatted texts."""
    template = chat.Template()
    done = chat.format_conversations(rows, template).withColumn("turns", template.read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")
    return done.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), hex_digest(said).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"), hex_digest(learned).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "first_bad_turn",
    )


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cycled_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3 and again for the sources in order of code points, null last."""
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().select("source", ((place - 1) % 3 + 1).alias("weight"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = documents(spark, data_dir)
    return mixing.mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), cycled_weights(docs))


def version_report(versions: DataFrame) -> DataFrame:
    """Fingerprints of each ``text`` and its ``edited`` version, and how like them and the ``other`` text are.

    Null texts count as empty.
    """
    text, edited = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "edited"))
    cut = versions.select(
        "doc_id", F.length(text).cast("bigint").alias("n_chars"), hex_digest(edited).alias("edited_sha256"),
        *[fingerprints.digests(F.col(c)).alias(c) for c in ("text", "edited", "other")],
    ).transform(cut_lineage)
    pair = lambda name: F.struct(F.lit(name).alias("version"), F.col("text").alias("a"), F.col(name).alias("b"))
    pairs = cut.select("doc_id", F.inline(F.array(pair("edited"), pair("other"))))
    near = fingerprints.likeness(pairs, ["doc_id", "version"]).groupBy("doc_id").agg(*[
        F.max(F.when(F.col("version") == v, F.col("likeness"))).alias(name) for v, name in (("edited", "near_edited"), ("other", "near_next"))])
    return cut.drop("other").join(near, "doc_id").select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.fingerprint(F.col("text")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint"), "near_edited", "near_next",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether fixed limits and the learned rules keep it."""
    docs = documents(spark, data_dir)
    rules = quality.learn_from_labels(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
    counted = quality.text_statistics(docs, keep=["doc_id"])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.select("doc_id", *quality.COUNTS[:5], failed.alias("base_failed"), (~failed & quality.is_good(rules)).alias("kept"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a network that never saw a quarter of them."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", language.held_out(F.col("doc_id")).alias("held_out"))
    net = language.learn_languages(docs.filter(~F.col("held_out")))
    return language.identify_language(docs, net, keep=["doc_id", "held_out"])


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document goes in sequences of at most 1,024 tokens, and a checksum of its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    pieces = packing.cut_documents(documents(spark, data_dir), f"{vocabulary}.json", f"{vocabulary}.tiktoken", end_id=2, keep=["doc_id"])
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), ["doc_id", "piece"])


LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def verify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of all documents, and whether each one still matches it after a third had their letters lower-cased."""
    leaf = lambda text: manifest.digest_fields([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, leaf(F.translate("text", LETTERS, LETTERS.lower())))
    leaves = documents(spark, data_dir).select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), changed.alias("changed"))
    proved = manifest.build_manifest(leaves, "lang", "doc_id")
    folded = manifest.fold_proof(F.coalesce("changed", "leaf"), F.col("proof"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("proof")), 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most often."""
    return collocations.find_collocations(documents(spark, data_dir).select("lang", "text"))
