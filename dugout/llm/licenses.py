"""License scans by diagonal voting.

Each text is cut into overlapping word triples.  Triples that also occur in a
license template vote for the diagonal (text position minus template
position) on which the template would lie.  A diagonal with all of a
template's votes is a verbatim copy; votes on neighbouring diagonals belong
to one copy with a few words added, changed or left out.  The words at its
place are then compared with the template's: it counts as found when enough of
them are there, and all that tell the license from its kin.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 3
# Phrases that prove a license wherever their words stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Notices found by similarity, in the words of the licenses.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2",
    "creative commons attribution noncommercial": "cc-by-nc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu general public license version 2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2",
}
# Words that a notice must have, next to each other, whatever else was changed: versions, and what related licenses lack.
REQUIRED = {
    "cc-by-nc": ("noncommercial",),
    "cc-by": ("attribution 4 0",),
    "gpl-3": ("gnu general", "3"),
    "gpl-2": ("gnu general", "2"),
    "lgpl": ("lesser",),
    "mpl-2": ("mozilla", "2 0"),
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def required_bits(phrase: str, parts: tuple[str, ...]) -> tuple[int, int]:
    """The words of ``parts`` in ``phrase``, and their pairs of neighbours, as bits by position."""
    words, singles, pairs = phrase.split(), 0, 0
    for part in map(str.split, parts):
        at = next(i for i in range(len(words)) if words[i:i + len(part)] == part)
        singles |= sum(1 << at + i for i in range(len(part)))
        pairs |= sum(1 << at + i for i in range(len(part) - 1))
    return singles, pairs


def template_grams(spark: SparkSession) -> DataFrame:
    """The word triples of all templates: a table of fixed size, about a hundred rows."""
    rows = [F.struct(F.lit(n).alias("template"), F.lit(label).alias("label"),
                     F.split(F.lit(phrase), " ").alias("template_words"), F.lit(n < len(PHRASES)).alias("exact"),
                     *[F.lit(mask).cast("long").alias(name) for name, mask in
                       zip(("singles", "pairs"), required_bits(phrase, () if n < len(PHRASES) else REQUIRED.get(label, ())))])
            for n, (phrase, label) in enumerate([*PHRASES.items(), *NOTICES.items()])]
    templates = spark.range(1).select(F.inline(F.array(*rows)))
    at = F.explode(F.sequence(F.lit(0), F.size("template_words") - GRAM)).alias("at")
    return templates.select("*", at).withColumn(
        "gram", F.xxhash64(*[F.get("template_words", F.col("at") + i) for i in range(GRAM)]))


def bits(n: Column, holds: Callable[[Column], Column]) -> Column:
    """A number with bit i set where ``holds(i)``, for i from 0 to ``n`` - 1."""
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i)
    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0).cast("long"),
                       lambda found, i: found.bitwiseOR(F.when(holds(i), bit(i)).otherwise(F.lit(0).cast("long"))))


def scan_licenses(documents: DataFrame, slack: int = 3, coverage: float = 0.8) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with the licenses named in its text.

    ``slack`` is how far apart the diagonals of one copy may lie, ``coverage``
    the share of a notice's words that must be found.  A word is found on a
    diagonal with votes, or up to ``slack`` beside one together with the word
    before or after it.  A copy is only looked at where three words in a row
    are unchanged, which a changed word can prevent in notices of four or five
    words.  Returns doc_id,
    n_words, n_base (places of the proving phrases), first_word and last_word
    (smallest and largest of their starts, null without one), base_labels,
    labels (with those found by similarity) and score (largest share of a
    template found).  A null or empty text has no words and no labels;
    repeated rows are judged one by one; other columns are ignored.
    """
    grams = template_grams(documents.sparkSession)
    # every text also sends one gram that no template has, so that none is lost in the join
    none = documents.sparkSession.range(1).select(
        F.lit(None).cast("int").alias("template"), F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("array<string>").alias("template_words"), F.lit(None).cast("boolean").alias("exact"),
        F.lit(None).cast("long").alias("singles"), F.lit(None).cast("long").alias("pairs"),
        F.lit(None).cast("int").alias("at"), F.lit(0).cast("long").alias("gram"))
    words = documents.select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), NOT_WORD), "").alias("words"))
    hashed = words.select(
        "doc_id", "row", "words",
        F.concat(F.transform("words", lambda w, i: F.xxhash64(w, *[F.get("words", i + n) for n in range(1, GRAM)])),
                 F.array(F.lit(0).cast("long"))).alias("grams"))
    size = F.size("template_words")
    matches = lambda i, aside=0: F.get("words", F.col("diagonal") + i + aside) == F.get("template_words", i)
    beside = F.sequence(F.lit(-slack), F.lit(slack))
    # the first of a run of votes compares the words for all on its diagonal
    first = (F.col("at") == 0) | ~F.coalesce(matches(F.col("at") - 1), F.lit(False))
    votes = (hashed.select("doc_id", "row", "words", F.posexplode_outer("grams").alias("pos", "gram"))
             .join(F.broadcast(grams.unionByName(none)), "gram")
             # the words themselves decide, not their hash
             .where(F.col("template").isNull() | (F.slice("words", F.col("pos") + 1, GRAM) == F.slice("template_words", F.col("at") + 1, GRAM)))
             .withColumn("diagonal", F.col("pos") - F.col("at"))
             .select("doc_id", "row", F.size("words").alias("n_words"), "template", "label", "exact", "singles", "pairs", "diagonal", "at",
                     size.alias("size"),
                     F.when(first, bits(size, matches)).alias("here"),
                     F.when(first, bits(size - 1, lambda i: F.exists(beside, lambda s: matches(i, s) & matches(i + 1, s)))).alias("joined")))
    diagonals = (votes.groupBy("row", "doc_id", "n_words", "template", "label", "exact", "singles", "pairs", "size", "diagonal")
                 .agg(F.count("at").alias("votes"), F.bit_or("here").alias("here"), F.bit_or("joined").alias("joined")))
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    copy = Window.partitionBy("row", "template", "copy")
    copies = (diagonals
              .withColumn("starts", F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > slack, F.lit(True)))
              .withColumn("copy", F.sum(F.col("starts").cast("int")).over(in_order))
              .withColumn("joined", F.bit_or("joined").over(copy))
              .withColumn("found", F.bit_or("here").over(copy).bitwiseOR(F.col("joined")).bitwiseOR(F.shiftleft("joined", 1)))
              .withColumn("share", F.coalesce(F.bit_count("found") / F.col("size"), F.lit(0.0))))
    proven = (F.col("found").bitwiseAND(F.col("singles")) == F.col("singles")) & (F.col("joined").bitwiseAND(F.col("pairs")) == F.col("pairs"))
    base = F.col("exact") & (F.col("votes") == F.col("size") - (GRAM - 1))
    labels = lambda where: F.array_join(F.sort_array(F.collect_set(F.when(where, F.col("label")))), ",")
    return copies.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").cast("long").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("diagonal"))).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(base | (~F.col("exact") & (F.col("share") >= coverage) & proven)).alias("labels"),
        F.max("share").alias("score")).drop("row")
