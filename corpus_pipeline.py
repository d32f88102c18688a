"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, base_dir) and returns what it keeps; its result
is written as Parquet and read again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import language, pii, rules, simhash
from martkit.llm.common import read, stored
from martkit.llm.queries import LABELLED_CHARACTERS, pack_documents


def aside(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents under column names that no operator uses, and these by the old ones."""
    names = {c: f"document_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def back(rows: DataFrame, names: dict[str, str], **changed: Column) -> DataFrame:
    """The documents' own columns again, with the ``changed`` ones as given."""
    return rows.select(*(changed.get(c, F.col(inner)).alias(c) for c, inner in names.items()))


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Label each document with its predicted language.

    Documents without any letter, null and empty texts among them, are dropped.
    Repeated rows are treated alike; an empty table stays empty."""
    rows, n = aside(docs)
    labelled = language.labelled_text(rows, n["text"], n["lang"], LABELLED_CHARACTERS, n["doc_id"])
    found = language.identify(rows, labelled, n["text"], tuple(n.values()))
    return back(found.where(F.col("lang_pred") != language.UNDETERMINED), n, lang=F.col("lang_pred"))


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, null and empty texts among them.

    Null languages and sources count as groups of their own; repeated rows are
    treated alike."""
    rows, n = aside(docs)
    return back(rules.judge(rows, n["text"], n["lang"], n["source"], tuple(n.values())).where("kept"), n)


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the smallest id, and one
    row of it if it repeats. Texts without words are near duplicates of each other."""
    rows, n = aside(docs)
    return back(simhash.near_duplicates(rows, n["text"], n["doc_id"], tuple(n.values())).where("first"), n)


def without_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew.

    Every row stays; null and empty texts stay as they are."""
    rows, n = aside(docs)
    clean = pii.redact(pii.find(rows, n["text"], tuple(n.values())), n["text"])
    return back(clean, n, n_chars=F.length(n["text"]).cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences. A null or empty text is
    its end token alone; repeated rows are packed each."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
