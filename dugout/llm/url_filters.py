"""URL filters: listed rules, and association rules mined for the URLs they leave open.

A listed rule decides its host, all subdomains and all paths below its own.
URLs that it blocks, and those with a seed word in their host, are labelled as
bad, all others as not known to be.  Labels only teach: what the listed rules
leave open is decided by mined rules, the tokens and, by FP-growth, the
combinations of tokens that go with bad URLs almost always.
Each mined rule stands in an index under its rarest token, so a URL is
compared with few rules.
"""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.stored import stored

BLOCK, ALLOW = "block", "allow"
#: Host words that mark a labelled example of a URL to block.
SEED_WORDS = ("adult", "ads", "bets", "casino", "pills", "spam")
#: Up to so many listed rules go to every task; more are joined by a shuffle.
RULES_EVERYWHERE = 100_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host, and the path without query and fragment; both empty for what is no full URL."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def host_words(host: Column) -> Column:
    return F.array_remove(F.split(host, r"[.\-]"), "")


def url_tokens(host: Column, path: Column) -> Column:
    """What rules are mined from: all words of the host, and all folders and the file name of the path, each after a slash."""
    names = F.transform(F.array_remove(F.split(path, "/"), ""), lambda name: F.concat(F.lit("/"), name))
    return F.array_distinct(F.concat(host_words(host), names))


def listed_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule of ``rules`` (rule, verdict) that fits each row of ``urls`` (row, host, path)."""
    split = rules.select("rule", "verdict", F.substring_index("rule", "/", 1).alias("suffix"),
                         F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("below"))
    if rules.limit(RULES_EVERYWHERE + 1).count() <= RULES_EVERYWHERE:
        split = F.broadcast(split)
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (urls.select("row", "path", F.explode(suffixes).alias("suffix")).join(split, "suffix")
               .where(F.col("path").startswith(F.col("below"))))
    return fitting.groupBy("row").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best")) \
        .select("row", "best.rule", "best.verdict")


def fitting(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Each row of ``urls`` (tokens) with each of ``rules`` (rarest, rule) whose tokens it has."""
    return (urls.withColumn("rarest", F.explode("tokens")).join(rules, "rarest")
            .where(F.size(F.array_except("rule", "tokens")) == 0))


def mined_blocks(urls: DataFrame, support: float, confidence: float) -> DataFrame:
    """The rows of ``urls`` (row, tokens, bad) that a mined rule fits.

    A rule is a token, or a combination of tokens that a share of ``support``
    of the bad URLs have; of all URLs that have it, a share of ``confidence``
    is bad.  It can only fit a URL that is not bad if there are enough bad ones
    to outweigh that one, so rarer combinations are not looked for.  Nothing
    that could be part of a rule is left out: tokens of fewer bad URLs are in no
    combination, those that are a rule alone need no company, and of tokens that
    stand in exactly the same URLs one speaks for all.
    """
    outweigh = confidence / (1 - confidence) if confidence < 1 else urls.count() + 1
    least = ceil(max(1, support * urls.where("bad").count(), outweigh) - 1e-6)
    each = urls.select("row", "bad", F.explode("tokens").alias("token"))
    is_rule = F.col("n_bad") >= confidence * F.col("n")
    frequent = stored(
        each.groupBy("token").agg(F.count("row").alias("n"), F.count_if("bad").alias("n_bad"), F.bit_xor(F.xxhash64("row")).alias("rows"))
        .where((F.col("n_bad") >= least) | is_rule).groupBy("n", "n_bad", "rows").agg(F.min("token").alias("token"))
        # the key sorts rare tokens first
        .select("token", is_rule.alias("alone"), F.format_string("%019d %s", "n", "token").alias("key")), "url-tokens")
    known = stored(each.join(frequent, "token").groupBy("row", "bad").agg(
        F.bool_or("alone").alias("alone"), F.sort_array(F.collect_list(F.when(~F.col("alone"), F.col("key")))).alias("tokens")), "url-known-tokens")
    alone = known.where("alone").select("row")
    several = known.where("size(tokens) > 1")
    examples = several.where("bad").select("tokens")
    n_examples = examples.count()
    if n_examples < least:
        return alone
    # half a URL less, as the product is rounded up
    model = FPGrowth(itemsCol="tokens", minSupport=(least - 0.5) / n_examples).fit(examples)
    candidates = stored(model.freqItemsets.where("size(items) > 1").select(
        F.array_min("items").alias("rarest"), F.col("items").alias("rule")), "url-candidates")
    alike = several.groupBy("tokens").agg(F.count("row").alias("n"), F.count_if("bad").alias("n_bad"))
    rules = stored(fitting(alike, candidates).groupBy("rarest", "rule").agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"))
                   .where(is_rule).select("rarest", "rule"), "url-rules")
    return alone.unionByName(fitting(several.where("not alone"), rules).select("row").distinct())


def judge_urls(pages: DataFrame, rules: DataFrame, support: float = 0.001, confidence: float = 0.95) -> DataFrame:
    """One row per row of ``pages`` (page_id, url) with what the filters say.

    ``rules`` lists (rule, verdict), as ``example.com/de/`` and ``block`` or
    ``allow``; the longest that fits wins.  URLs without one are blocked if a
    mined rule fits, else allowed.  Returns
    page_id, host, path, rule (null where none is listed) and verdict.  A null
    url, or one without ``://``, has an empty host and path and is allowed;
    repeated rows are judged alike; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = stored(pages.select(F.monotonically_increasing_id().alias("row"), "page_id", host.alias("host"), path.alias("path"))
                  .withColumn("tokens", url_tokens(F.col("host"), F.col("path"))), "urls")
    judged = stored(urls.join(listed_verdicts(urls, rules), "row", "left"), "urls-by-rule")
    seeded = F.arrays_overlap(host_words(F.col("host")), F.array(*map(F.lit, SEED_WORDS)))
    bad = seeded | F.coalesce(F.col("verdict") == BLOCK, F.lit(False))
    blocked = mined_blocks(judged.select("row", "tokens", bad.alias("bad")), support, confidence).withColumn("mined", F.lit(BLOCK))
    return judged.join(blocked, "row", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "mined", F.lit(ALLOW)).alias("verdict"))
