"""Token counts with a digest cache.

Counts are kept by the digest of a text and the digest of the vocabulary file,
so a text is encoded once, however many rows hold it and however often counts
are asked for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import tokenizers as T
from dugout.llm import words as W
from dugout.llm.stored import stored
from dugout.sources.sinks import new_run_folder, shared_folder

CACHE = "digest binary, tokenizer string, n_tokens long"


def read_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The stored counts; none where nothing was stored yet."""
    try:
        return spark.read.schema(CACHE).parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE)


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokenizer = T.load(path)
    for batch in W.blocks(batches):
        yield pa.record_batch({
            "digest": batch.column("digest"),
            "n_tokens": pa.array([len(tokenizer.encode(t)) for t in batch.column("text").to_pylist()], pa.int64())})


def count_tokens(documents: DataFrame, path: str, cache: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of each whole text of ``documents`` (doc_id, text) by the vocabulary file ``path``.

    ``cache`` is a folder of earlier counts, to which new ones are appended;
    without it, this run gets a folder of its own.  Returns doc_id, n_bytes
    (UTF-8), n_tokens and over_limit (more tokens than ``limit``).  Special
    strings in a text count as one token; nothing is added, cut or padded.
    Null reads as empty, repeated rows are counted each, other columns are
    ignored.
    """
    spark = documents.sparkSession
    cache = cache or new_run_folder(shared_folder(spark), "token-counts")
    with open(path, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    digests = stored(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "text-digests")
    known = read_cache(spark, cache).where(F.col("tokenizer") == version)
    # one row stands for all equal texts that have no count yet
    misses = digests.groupBy("digest").agg(F.min("doc_id").alias("first")).join(known, "digest", "left_anti")
    (texts.join(misses.hint("shuffle_hash"), (texts["digest"] == misses["digest"]) & texts["doc_id"].eqNullSafe(misses["first"]))
     .select(texts["digest"], "text")
     .mapInArrow(partial(_encode, path=path), "digest binary, n_tokens long")
     .select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache))
    # two runs at once, or repeated rows, may store a text twice, with the same count
    counts = read_cache(spark, cache).where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return digests.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
