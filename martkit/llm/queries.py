"""Jobs of (spark, base_dir) that run each corpus operator over its whole table."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import bpe, codes, language, overlap, packing, pii, quality, rules, scoring, search, sharding, simhash
from martkit.llm.common import id_remainder, read, stored

#: Labelled characters per language that an automaton is built from.
LABELLED_CHARACTERS = 40_000


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def predicted_languages(docs: DataFrame, learn: Column, keep: tuple[str, ...]) -> DataFrame:
    """Predict the language of all ``docs`` after learning from those with ``learn``."""
    labelled = language.labelled_text(docs.where(learn), "text", "lang", LABELLED_CHARACTERS, "doc_id")
    return language.identify(docs, labelled, keep=keep)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a quarter is held out from learning."""
    docs = read(spark, base_dir, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    return predicted_languages(docs, ~held_out, ("doc_id",)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, base rules and the adaptive verdict of every document."""
    return rules.judge(read(spark, base_dir, "documents")).drop("n_lines")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, base_dir, "documents")).drop("first")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document, by kind and place."""
    found = pii.find(read(spark, base_dir, "documents"))
    counts = [pii.counted(F.col("base"), k).alias(f"n_{name}") for k, name in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(pii.listed(F.col("base")), 256).alias("base_sha256"), pii.listed(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as pieces of full training sequences."""
    return pack_documents(read(spark, base_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    tokenizer = tokenizer_file("word_bpe_49k.json").read_text()
    return packing.pack(packing.pieces(docs, tokenizer))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh is held out from learning."""
    docs = read(spark, base_dir, "documents")
    held_out = id_remainder("doc_id", 7) == 2
    scored = scoring.score_texts(docs, ~held_out, tokenizer_file("word_bpe_49k.json").read_text())
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return search.top_inner_products(read(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned quality of every document; a fifth is held out from learning."""
    docs = read(spark, base_dir, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    labels = read(spark, base_dir, "labels").select("doc_id", "quality").dropDuplicates(["doc_id"])
    labelled = docs.where(~held_out).select("doc_id", "text").join(labels, "doc_id")
    scored = quality.score_quality(docs, quality.learn_from(labelled, "quality"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text they decode to."""
    return bpe.encode_texts(read(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken").read_text())


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = sharding.shard_documents(read(spark, base_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of every vector, the error of its label, and a digest of the codebooks."""
    coded, books = codes.encode_vectors(read(spark, base_dir, "embeddings"), keep=("vec_id", "label"))
    coded = stored(coded, "codes")
    per_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    two_digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.concat_ws("", two_digits).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def overlapping_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return overlap.overlap_groups(read(spark, base_dir, "documents"), 3, 90)
