"""Chat formatting by prefix-target expansion.

Every assistant turn becomes its own training example: all turns before it
are context, and only that reply is trainable.  Turns after the last reply
(or a conversation without one) close with an example that has no target, so
the examples hold every turn.

Template: each turn reads ``<|turn|>role`` newline ``text<|end|>`` newline.
Control strings inside a text (``<|``, ``<s>``, ``</s>``, ``[INST]``,
``[/INST]``) are escaped by one backslash after their first character, which
:func:`read_examples` takes out again, so any text survives the round trip.

The text of all examples together grows with the square of a conversation's
length; that is what the expansion yields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
TRAINED_ROLE = "assistant"
# a control string: opening character, backslashes put there by escaping, the rest
_OPEN, _REST = r"(<|\[)", r"(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _OPEN + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _OPEN + r"\\" + _REST, "$1$2$3")


def expand_replies(conversations: DataFrame) -> DataFrame:
    """One row per example of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, example (from 0), text, loss_start and loss_length
    (characters of the trainable span, counted from 0; a length of 0 where
    nothing is trained) and closes (true for the example that holds every
    turn).  Turns are ordered by turn number, ties by role and text; repeated
    rows stay repeated turns.  Null texts and roles read as empty, rows with a
    null conv_id form one conversation, other columns are ignored, and no rows
    give no examples.
    """
    turns = (conversations.select(
        "conv_id",
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .alias("turn"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    written = turns.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            # a role may hold any character, so it is URL-encoded: one line, no control string
            F.concat(F.lit(TURN), F.url_encode(t["role"]), F.lit("\n")).alias("head"),
            escape(t["text"]).alias("body"),
            (t["role"] == TRAINED_ROLE).alias("trained"))).alias("turns"))
    pieces = written.select(
        "conv_id", "turns",
        F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))).alias("pieces"),
        F.filter(F.sequence(F.lit(1), F.size("turns")),
                 lambda i: F.get("turns", i - 1)["trained"] | (i == F.size("turns"))).alias("ends"))
    examples = pieces.select("conv_id", "pieces", "turns", F.posexplode("ends").alias("example", "end"))
    reply = F.get("turns", F.col("end") - 1)
    return examples.select(
        "conv_id", "example",
        F.array_join(F.slice("pieces", 1, F.col("end")), "").alias("text"),
        F.when(reply["trained"], F.char_length(reply["body"])).otherwise(0).alias("loss_length"),
        (F.col("end") == F.size("pieces")).alias("closes"),
    ).withColumn("loss_start", F.char_length("text") - F.lit(len(END)) - F.col("loss_length"))


def trained_text(text: Column, start: Column, length: Column) -> Column:
    """The reply that an example trains, as it read before formatting."""
    return unescape(F.substring(text, start + 1, length))


def read_turns(text: Column) -> Column:
    """The turns of an example as an array of (role, text), read from its formatted text."""
    body = F.split(text, r"<\|turn\|>")
    return F.transform(F.slice(body, 2, F.greatest(F.size(body) - 1, F.lit(0))), lambda t: F.struct(
        F.url_decode(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.regexp_extract(t, r"(?s)^[^\n]*\n(.*)<\|end\|>\n$", 1)).alias("text")))


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Digests of each conversation, read back from its examples.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline of
    each turn), loss_chars and loss_sha256 (all trained replies in order) and
    formatted_chars (of all examples).
    """
    turns = F.when(F.col("closes"), read_turns(F.col("text")))
    read = examples.select(
        "conv_id", "example", "loss_start", "loss_length", "text", turns.alias("turns")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
                            ""), 256).alias("turns_sha256"),
        F.struct("example", trained_text(F.col("text"), F.col("loss_start"), F.col("loss_length")).alias("reply"))
        .alias("loss"),
        F.char_length("text").cast("long").alias("chars"), F.col("turns").isNotNull().alias("closes"))
    return (read.groupBy("conv_id").agg(
        F.max(F.when(F.col("closes"), F.col("n_turns"))).alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
        F.array_join(F.transform(F.sort_array(F.collect_list("loss")), lambda x: x["reply"]), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"))
        .select("conv_id", "n_turns", "turns_sha256", F.char_length("loss").cast("long").alias("loss_chars"),
                F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
