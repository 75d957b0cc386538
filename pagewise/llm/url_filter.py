"""Judging URLs by curated rules and by association rules mined from labels.

A curated rule names a host and the start of a path.  It covers its host and all
subdomains; the longest rule that fits decides.  URLs that no curated rule fits are
judged by mined rules: single URL tokens (host parts, path words, query keys) whose
labelled URLs are mostly bad, then combinations that FP-growth finds among the bad URLs
left.  A mined rule is filed under the token that it shares with the fewest rules; a URL
meets only the rules filed under its own tokens.

A null URL, or one without "://", has an empty host and path, fits no curated rule
and has no tokens, so it is allowed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.llm.storage import stored


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def url_tokens(url: Column) -> Column:
    """Distinct tokens: the host's endings, path words (numbers as one token) and query keys."""
    host, path = url_parts(url)
    parts = F.split(host, r"\.")
    endings = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(4))),
        lambda n: F.concat(F.lit("host="), F.array_join(F.slice(parts, -n, n), ".")))
    words = F.transform(F.filter(F.split(path, r"[^\p{L}\p{N}]+"), lambda w: w != ""),
                        lambda w: F.concat(F.lit("path="), F.regexp_replace(w, r"^\p{N}+$", "0")))
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    keys = F.transform(F.filter(F.split(query, "&"), lambda k: k != ""),
                       lambda k: F.concat(F.lit("query="), F.substring_index(k, "=", 1)))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.concat(endings, words, keys)))


def curated_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule (host, path start, verdict) that fits, as text, and its verdict; null if none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, says in sorted(rules, key=lambda r: (len(r[0]) + len(r[1]), len(r[0]))):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, says).otherwise(verdict)
    return name, verdict


def tokens_as_items(tokens: DataFrame, min_urls: int) -> DataFrame:
    """Tokens that exactly the same rows have count as one item: item, its tokens.

    `tokens` has row and token.  Sets of rows are compared by their number and two hashes.
    """
    same_rows = [F.bit_xor(F.xxhash64("row", F.lit(seed))).alias(f"rows{seed}") for seed in (1, 2)]
    sets = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"), *same_rows).where(F.col("n") >= min_urls)
    return sets.groupBy("n", "rows1", "rows2").agg(F.min("token").alias("item"), F.collect_list("token").alias("tokens"))


def rules_that_fit(urls: DataFrame, key: str, rules: DataFrame) -> DataFrame:
    """(key, antecedent) for all `rules` whose tokens a row of `urls` has among its `tokens`.

    A rule is filed under one token, that in the fewest rules; a URL meets only the rules under its own tokens.
    """
    entries = rules.select("antecedent", F.explode("antecedent").alias("token"))
    shared = entries.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    # Of tokens in as many rules, the longest names the most particular part of a URL.
    place = F.struct("n", -F.length("token"), "token")
    index = entries.join(shared, "token").groupBy("antecedent").agg(F.min_by("token", place).alias("token"))
    return (urls.select(key, "tokens", F.explode("tokens").alias("token")).join(index, "token")
            .where(F.size(F.array_except("antecedent", "tokens")) == 0).select(key, "antecedent"))


def mine_rules(labelled: DataFrame, min_urls: int = 20, min_confidence: float = 0.6) -> DataFrame:
    """Token combinations of bad URLs: antecedent, confidence and bad_urls, the number of bad URLs behind it.

    `labelled` has url and bad (boolean).  A rule needs `min_urls` bad URLs, however many are
    labelled, so chance makes no rules on small tables and a bad host is found in large ones.
    `min_confidence` of the URLs that have its tokens must be bad.

    Single tokens are tried first.  Only bad URLs that none of them covers are mined for
    combinations, and tokens that always occur together there count as one, so a template
    with many words gives one combination instead of one for each subset of its words.
    """
    urls = stored(labelled.where(F.col("bad").isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), "bad", url_tokens(F.col("url")).alias("tokens")), "labelled-urls")
    counts = stored(urls.select("bad", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count_if("bad").alias("n_bad"), F.count(F.lit(1)).alias("n_urls")).where(F.col("n_bad") >= min_urls), "url-tokens")
    single = counts.withColumn("confidence", F.col("n_bad") / F.col("n_urls")).where(F.col("confidence") >= min_confidence)
    rules = single.select(F.array("token").alias("antecedent"), "confidence", F.col("n_bad").alias("bad_urls"))

    useful = urls.where("bad").select("row", F.explode("tokens").alias("token")).join(counts.select("token"), "token")
    covered = useful.join(single.select("token"), "token", "left_semi").select("row").distinct()
    left = stored(useful.join(covered, "row", "left_anti"), "uncovered-urls")
    items = stored(tokens_as_items(left, min_urls), "url-items")
    baskets = stored(left.join(items.select(F.col("item").alias("token")), "token").groupBy("row").agg(
        F.collect_list("token").alias("items")), "url-baskets")
    rows = baskets.count()
    if rows < min_urls:
        return stored(rules, "url-rules")

    # Half a URL less, as the share is multiplied by their number again and rounded up.
    found = FPGrowth(itemsCol="items", minSupport=(min_urls - 0.5) / rows).fit(baskets).freqItemsets
    sets = found.select("items", F.explode("items").alias("item")).join(items, "item")
    sets = stored(sets.groupBy("items").agg(F.array_sort(F.flatten(F.collect_list("tokens"))).alias("antecedent")), "url-sets")
    # A combination's share of bad URLs is taken over all labelled ones, those that single tokens cover included.
    fits = rules_that_fit(urls.select(F.struct("row", "bad").alias("url"), "tokens"), "url", sets)
    combined = fits.groupBy("antecedent").agg(
        (F.count_if("url.bad") / F.count(F.lit(1))).alias("confidence"), F.count_if("url.bad").alias("bad_urls"))
    return stored(rules.unionByName(combined.where(F.col("confidence") >= min_confidence)), "url-rules")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], mined: DataFrame,
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Per page: page_id, host, path, the curated rule that fits (or null) and the verdict, allow or block."""
    host, path = url_parts(F.col(url_column))
    parts = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"),
                         host.alias("host"), path.alias("path"))
    rule, says = curated_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.select("*", rule.alias("rule"), says.alias("says"))

    # Distinct open URLs meet the index, so a URL that many pages share is matched once.
    open_urls = ruled.where("says IS NULL AND url IS NOT NULL").select("url").distinct()
    tokens = open_urls.select("url", url_tokens(F.col("url")).alias("tokens"))
    blocked = rules_that_fit(tokens, "url", mined).select("url", F.lit("block").alias("found")).distinct()
    return ruled.join(blocked, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("says", "found", F.lit("allow")).alias("verdict"))
