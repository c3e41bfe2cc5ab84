"""Cleaning a corpus for training, stage by stage.

``STAGES`` lists (name, function); each function takes the session, the
documents that its predecessor kept, and the folder of tables, and returns
documents with all their columns.  The last returns token ids instead.  Every
stage judges row by row, whether ids are missing, repeated or unique, and takes
empty tables and columns of any name.
"""

from __future__ import annotations

import gc

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import bpe, decontamination, jaccard_join, quality, tokenizers, toxicity
from dugout.llm.jobs import VOCABULARY, table
from dugout.llm.stored import stored


def _release(spark: SparkSession) -> None:
    """Let go of what earlier stages left behind.

    Spark removes their shuffle files and broadcast tables once the garbage
    collectors of Python and the JVM find them unused, and a stage makes many.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    spark.sparkContext._jvm.System.gc()


def _numbered(documents: DataFrame) -> DataFrame:
    """Every row of ``documents`` as one value, ``document``, with a number of its own, ``row``.

    Stages decide by that number: ids may be missing or repeated.  It is stored
    with the rows, so that it stays the same when they are read again.
    """
    return stored(documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "numbered-documents")


def _texts(numbered: DataFrame) -> DataFrame:
    """What operators judge, with the row's number for its id."""
    return numbered.select(F.col("row").alias("doc_id"), "document.text")


def _without(numbered: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents but for the rows whose number is a doc_id of ``rejected``."""
    gone = rejected.select(F.col("doc_id").alias("row"))
    return numbered.join(gone.hint("shuffle_hash"), "row", "left_anti").select("document.*")


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic.

    Null and empty texts are scored like others; without enough labels nothing is dropped.
    """
    _release(spark)
    rows = _numbered(documents)
    model = toxicity.learn(rows.select("document.doc_id", "document.text"), table(spark, tables_dir, "labels"))
    return _without(rows, toxicity.score_with(model, _texts(rows)).where("predicted = 1"))


def drop_low_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts don't.

    A label holds for every row with its doc_id.
    """
    _release(spark)
    rows = _numbered(documents)
    labels = (rows.select("row", "document.doc_id").join(table(spark, tables_dir, "labels").select("doc_id", "quality"), "doc_id")
              .select(F.col("row").alias("doc_id"), "quality"))
    return _without(rows, quality.judge_quality(_texts(rows), labels).where("not kept"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, repeated rows included, the first document.

    Texts without words are copies of nothing and stay.
    """
    _release(spark)
    rows = _numbered(documents)
    return _without(rows, jaccard_join.near_duplicates(_texts(rows)).where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark; null and empty texts share none."""
    _release(spark)
    rows = _numbered(documents)
    found = decontamination.find_contamination(_texts(rows), table(spark, tables_dir, "benchmark"))
    return _without(rows, found.where("contaminated"))


def encode(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, n_tokens and ids (little-endian, 32 bits each); none for null and empty texts."""
    _release(spark)
    encoded = bpe.encode_texts(documents, tokenizers.vocabulary(VOCABULARY))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    documents = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return documents
