"""URL filter: listed hosts and paths first, boosted trees on the form of the URL for the rest.

URLs that a listed rule decides are the labelled examples. The trees learn from
all of them and judge the URLs that no rule fits. What they say of
such a URL counts only as far as they can tell a good one when they see it:
trees that never saw one of the allowing rules judge that rule's URLs, and a URL
is blocked only if it looks worse than nearly all of these. So where the form of
a URL says nothing, or the examples are of one kind, URLs are allowed.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import read
from ledgerline.session import materialize

# (rule, verdict): a host, which stands for its subdomains too, and the start of a path.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
# Parts into which the allowing rules are dealt for this test, and the share of their URLs that a block may hit.
FOLDS = 5
WRONG_BLOCKS = 0.05
FEATURES = ["length", "depth", "digit_share", "entropy", "parameters", "host_labels", "hyphens", "suffix_blocked"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: tuple[tuple[str, str], ...], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; NULL where none does."""
    rule = verdict = F.when(F.lit(False), F.lit(None).cast("string"))
    for text, said in sorted(rules, key=lambda r: -len(r[0])):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        rule, verdict = rule.when(fits, F.lit(text)), verdict.when(fits, F.lit(said))
    return rule, verdict


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def url_features(urls: DataFrame) -> DataFrame:
    """What the form of ``url`` tells, without its suffix statistics."""
    url, size = F.coalesce(F.col("url"), F.lit("")), F.greatest(F.length(F.coalesce("url", F.lit(""))), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.filter(F.array_distinct(F.split(url, "")), lambda c: c != ""), F.lit(0.0),
                          lambda total, c: total - share(c) * F.log2(share(c)))
    return urls.withColumns({
        "length": F.length(url), "depth": _count(F.col("path"), "/"), "digit_share": _count(url, "[0-9]") / size,
        "entropy": entropy, "parameters": _count(url, "="), "host_labels": _count(F.col("host"), r"\."),
        "hyphens": _count(F.col("host"), "-"), "suffix": F.substring_index("host", ".", -1)})


def block_chances(labelled: DataFrame, urls: DataFrame) -> DataFrame:
    """``urls`` with ``block_chance``, by trees that learn from the URLs of ``labelled``."""
    known = labelled.agg(F.avg("label"), F.min("label"), F.max("label")).first()
    if known[1] == known[2]:
        return urls.withColumn("block_chance", F.lit(known[0] or 0.0))
    # Labelled hosts end as their rules do, so there are no more suffixes than rules. A suffix with one verdict only tells what its rule says.
    suffixes = F.broadcast(labelled.groupBy("suffix").agg(F.avg("label").alias("suffix_blocked")).filter("suffix_blocked > 0 AND suffix_blocked < 1"))
    ready = lambda df: VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        df.join(suffixes, "suffix", "left").fillna(known[0], ["suffix_blocked"]))
    trees = GBTClassifier(maxIter=10, maxDepth=3, seed=5).fit(ready(labelled).select("features", "label"))
    chance = F.round(1 / (1 + F.exp(-2 * F.element_at(vector_to_array("rawPrediction"), 2))), 6)
    return trees.transform(ready(urls)).withColumn("block_chance", chance)


def least_chance(labelled: DataFrame, rules: tuple[tuple[str, str], ...]) -> float:
    """The chance above which a URL is blocked: nearly all allowed URLs stay below it when their own rule is unknown."""
    allowing = [rule for rule, said in rules if said == "allow"]
    judged = []
    for fold in range(min(FOLDS, len(allowing))):
        left_out = F.col("rule").isin(allowing[fold::FOLDS])
        if not (unseen := labelled.filter(left_out)).isEmpty():
            judged.append(block_chances(labelled.filter(~left_out), unseen).select("block_chance"))
    if not judged:
        return 1.0
    return max(0.5, reduce(DataFrame.unionByName, judged).agg(
        F.expr(f"percentile_disc({1 - WRONG_BLOCKS}) WITHIN GROUP (ORDER BY block_chance)")).first()[0])


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row, repeated rows too, with the chance of a block."""
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, said = matching_rule(rules, F.col("host"), F.col("path"))
    known = url_features(split.withColumns({"rule": rule, "said": said}))
    labelled = materialize(known.filter(F.col("said").isNotNull()).select(
        "rule", "suffix", *FEATURES[:-1], (F.col("said") == "block").cast("double").alias("label")), "labelled-urls")
    learned = F.when(F.col("block_chance") > least_chance(labelled, rules), "block").otherwise("allow")
    return block_chances(labelled, known).select("page_id", "host", "path", "rule", F.coalesce("said", learned).alias("verdict"), "block_chance")


def page_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    return judge_urls(read(spark, location, "pages"))
