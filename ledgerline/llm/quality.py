"""Quality rules as a short-circuit cascade.

A document is rejected by the first rule that it breaks, so what a rule costs
depends on how many documents still reach it. Each rule's cost and what it
rejects are measured on a sample, and the rules then run in the order of
rejections per second. The order changes the time only, never the verdict.

A missing text has no words. Every rule sees the whole text.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import SPACE, SPACE_CHARS, read
from ledgerline.session import materialize


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.filter(F.split(trimmed, SPACE), lambda w: w != "")


def word_characters(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def symbols(text: Column) -> Column:
    """Characters that mark up or decorate text rather than write it."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^#*$%&|<>]+", "")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def repeated_words(words: Column, width: int = 3) -> Column:
    """Words inside windows of ``width`` words that the text holds at least twice.

    Windows are hashed and packed with their place into one number each;
    sorting these brings equal windows together. Sorted places then give the
    words that the repeated windows cover, overlaps counted once.
    """
    def covered(hashes: Column, n: Column) -> Column:
        room = F.floor(F.lit(float(1 << 62)) / n)
        packed = F.array_sort(F.transform(hashes, lambda h, i: F.pmod(h, room) * n + i))

        def places(keys: Column) -> Column:
            window = lambda k: k - F.pmod(k, n)
            like = lambda k, i: F.coalesce(window(F.get(keys, i)) == window(k), F.lit(False))
            twice = F.filter(keys, lambda k, i: like(k, i - 1) | like(k, i + 1))
            return F.array_sort(F.transform(twice, lambda k: F.pmod(k, n)))

        steps = lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(p, i + 1) - x, F.lit(width)))),
            F.lit(0).cast("long"), lambda total, x: total + x)
        return let(let(packed, places), steps)

    last = F.greatest(F.size(words) - width, F.lit(0))
    hashes = F.transform(F.sequence(F.lit(0), last),
                         lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(width)]))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
               .otherwise(covered(h, F.size(h).cast("long"))))


class Rule(NamedTuple):
    """``rejects(text, words)`` is true for a document that the rule turns away."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _letters(text: Column, kind: str) -> Column:
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), rf"[^\p{{{kind}}}]+", ""))


BASE_RULES = (
    Rule("too short", lambda text, words: F.size(words) < 50),
    Rule("repeats itself", lambda text, words: 100 * repeated_words(words) > 50 * F.size(words)),
)
RULES = (
    Rule("mostly symbols", lambda text, words: 10 * symbols(text) > F.size(words)),
    Rule("odd word length", lambda text, words: ~let(
        word_characters(words) / F.greatest(F.size(words), F.lit(1)), lambda mean: mean.between(2, 15))),
    Rule("repeated lines", lambda text, words: 2 * repeated_lines(text) > F.size(F.split(F.coalesce(text, F.lit("")), "\n"))),
    Rule("shouting", lambda text, words: 2 * _letters(text, "Lu") > _letters(text, "L")),
    Rule("few letters", lambda text, words: 2 * _letters(text, "L") < word_characters(words)),
)


def rank_rules(docs: DataFrame, rules: tuple[Rule, ...], text: str = "text", rows: int = 2000) -> list[Rule]:
    """``rules`` by rejections per second, measured on a sample of about ``rows`` documents.

    What a rule rejects counts only where the rules before it let the document through.
    """
    share = min(1.0, rows / max(docs.count(), 1))
    # Every task draws from its own documents; only the sample is moved and split into words.
    sample = docs.select(F.col(text).alias("text")).sample(share, seed=7).repartition(8)
    sample = materialize(sample.withColumn("words", words_of(F.col("text"))), "rule-sample")
    flags = [r.rejects(F.col("text"), F.col("words")) for r in rules]

    def seconds(flag: Column) -> float:
        began = time.perf_counter()
        sample.agg(F.count_if(flag)).collect()
        return time.perf_counter() - began

    # What a job costs anyway is no rule's cost.
    idle = min(seconds(F.lit(False)) for _ in range(3))
    cost = [max(min(seconds(f), seconds(f)) - idle, idle / 100) for f in flags]
    # At most one row for each sampled document.
    seen = sample.groupBy(*[F.coalesce(f, F.lit(False)).alias(f"r{i}") for i, f in enumerate(flags)]).count().collect()
    order: list[int] = []
    while len(order) < len(rules):
        open_rows = [r for r in seen if not any(r[i] for i in order)]
        rate = {i: sum(r["count"] for r in open_rows if r[i]) / cost[i] for i in range(len(rules)) if i not in order}
        order.append(max(rate, key=lambda i: (rate[i], -cost[i])))
    return [rules[i] for i in order]


def passes(text: Column, words: Column, rules: list[Rule]) -> Column:
    """Whether a document breaks none of ``rules``; later rules run only if the earlier ones let it through."""
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        verdict = verdict.when(rule.rejects(text, words), F.lit(False))
    return verdict.otherwise(F.lit(True))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that break no rule, base rules included."""
    rules = rank_rules(docs, BASE_RULES + RULES, text)
    return docs.filter(let(words_of(F.col(text)), lambda words: passes(F.col(text), words, rules)))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Text statistics and the verdict on every document."""
    docs = read(spark, location, "documents").select("doc_id", "text")
    rules = rank_rules(docs, RULES)
    text, words = F.col("text"), F.col("_words")
    measured = docs.withColumn("_words", words_of(text)).select(
        "doc_id", F.size(words).cast("long").alias("n_words"), word_characters(words).alias("word_chars"),
        symbols(text).alias("n_symbols"), repeated_lines(text).alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"), passes(text, words, rules).alias("_passes"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
                    .withColumn("kept", ~failed & F.col("_passes")).drop("_passes"))
