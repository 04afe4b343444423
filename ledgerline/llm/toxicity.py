"""Toxic passages by the best-scoring stretches of words.

Words are read in overlapping groups of letters, so that endings, compounds and
text without spaces are all scored. Groups score by how much likelier they are
in toxic texts than in others, with their frequency in all texts as a Dirichlet
prior; only groups whose score stands clear of its own error count, and every
other place costs a little. Each different text counts a group once, so copies
and repeated lines add nothing. One pass over a text finds all its best-scoring
stretches (Ruzzo and Tompa), in time that grows with the length of the text.
Chance alone gives a best stretch that follows an extreme-value distribution,
which turns stretches into one score from 0 to 1 for texts of any length.

A text without any scoring group, a missing text too, scores 0. A document that
is labelled twice is toxic if one of its labels says so.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import read
from ledgerline.session import materialize

# Labelled documents that the word scores are learned from, at most.
TRAINING_ROWS = 30_000
# The prior of a group, as a share of the texts that have it.
PRIOR = 0.1
LEAST_ODDS = 1.0
LEAST_Z = 3.0
# What a place without a score costs, and chance stretches for each place of a text.
COST = 0.02
CHANCE = 0.5
TOXIC = 0.7
# Letters in a group; the start of a word counts as one.
GROUP = 5
_WORD = re.compile(r"[^\W\d_]+")


def letter_groups(word: str) -> list[list[str]]:
    """The groups of letters of ``word``, those that start in the same ``GROUP`` letters together as one place."""
    word = f"^{word.lower()}"
    starts = max(1, len(word) - GROUP + 1)
    return [[word[i:i + GROUP] for i in range(at, min(at + GROUP, starts))] for at in range(0, starts, GROUP)]


def word_scores(texts: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Log-odds of the groups in ``texts`` (``text``, ``toxic`` 0 or 1) that clearly mark toxic ones, and their share of other texts' places."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(*batch.columns):
                places = [groups for word in _WORD.findall(text.as_py()) for groups in letter_groups(word)]
                found = Counter(group for groups in places for group in groups)
                yield pa.RecordBatch.from_arrays(  # the places themselves are counted as the group null
                    [pa.array([toxic.as_py()] * (len(found) + 1), pa.int64()), pa.array([None, *found], pa.string()),
                     pa.array([len(places), *found.values()], pa.int64())], ["toxic", "word", "n"])

    different = texts.filter(F.col("text").isNotNull()).select(F.col("toxic").cast("long"), "text").dropDuplicates()
    counts = materialize(different.mapInArrow(count, "toxic long, word string, n long").groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"), F.sum((1 - F.col("toxic")) * F.col("n")).alias("places")), "letter-groups")
    groups = counts.filter(F.col("word").isNotNull())
    n = groups.agg(F.sum("bad"), F.sum("good")).first()
    if not n[0] or not n[1]:
        return {}, {}
    places = counts.filter(F.col("word").isNull()).first().places
    prior, everything = PRIOR * (F.col("bad") + F.col("good")), PRIOR * (n[0] + n[1])
    odds = lambda c, total: F.log((F.col(c) + prior) / (F.lit(total + everything) - F.col(c) - prior))
    score = odds("bad", n[0]) - odds("good", n[1])
    z = score / F.sqrt(1 / (F.col("bad") + prior) + 1 / (F.col("good") + prior))
    # Common enough for a clear score, so far fewer than the sample has words.
    marks = groups.filter(F.col("bad") >= 5).select(
        "word", score.alias("score"), z.alias("z"), ((F.col("places") + 0.5) / places).alias("share"))
    clear = marks.filter((F.col("z") >= LEAST_Z) & (F.col("score") >= LEAST_ODDS)).collect()
    return {r.word: r.score for r in clear}, {r.word: r.share for r in clear}


def best_stretches(scores: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """(first place, end, score) of every best-scoring stretch, given the places that score and their scores."""
    # First place, end, total before it, total at its end, the nearest earlier stretch with a lower total before it.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, 0
    for place, score in scores:
        total -= COST * (place - last)
        first, low, high = place, total, total + score
        total, last = high, place + 1
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= high:
                found.append((first, last, low, high, at))
                break
            first, _, low, _, before = found[at]
            del found[at:]
            at = before
    return [(a, b, high - low) for a, b, low, high, _ in found]


def decay(scores: dict[str, float], share: dict[str, float]) -> float:
    """How fast a chance stretch's likelihood falls with its score: the positive root of the mean of exp(x * score) = 1."""
    low, high = 0.01, 20.0
    mean = lambda x: (1 - sum(share.values())) * math.exp(-COST * x) + sum(p * math.exp(x * scores[w]) for w, p in share.items())
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return low


def score_texts(docs: DataFrame, scores: dict[str, float], rate: float = 1.0) -> DataFrame:
    """(``doc_id``, ``score``, ``passages``) of every document; passages hold the characters where they start and end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(100_000)
        def best(word: str) -> list[float]:
            return [max(scores.get(group, 0.0) for group in groups) for groups in letter_groups(word)]

        for batch in batches:
            totals, passages = [], []
            for text in batch.column(1):
                marks, spans, places = [], {}, 0
                for word in _WORD.finditer(text.as_py() or ""):
                    found = best(word[0])
                    for i, score in enumerate(found):
                        if score:
                            marks.append((places + i, score))
                            start = word.start() + max(0, i * GROUP - 1)
                            spans[places + i] = start, min(word.end(), start + 2 * GROUP)
                    places += len(found)
                chance = math.log(max(1.0, CHANCE * places))
                clear = [(spans[a][0], spans[b - 1][1], rate * s - chance) for a, b, s in best_stretches(marks) if rate * s > chance]
                totals.append(math.exp(-math.exp(-min(50.0, sum(c[2] for c in clear)))) if clear else 0.0)
                passages.append([{"start": a, "end": b, "score": s} for a, b, s in clear])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.float64()), pa.array(passages, kind)],
                                             ["doc_id", "score", "passages"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, score double, passages array<struct<start:int,end:int,score:double>>")


def toxic_documents(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document; a third of the labels, by ``doc_id``, is held out from training."""
    docs = read(spark, location, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = read(spark, location, "labels").select("doc_id", F.col("toxic").cast("long")).filter(
        F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, TRAINING_ROWS / max(1, labels.count()))
    # So few rows that they go to the documents; the texts stay where they are.
    sample = F.broadcast(labels.sample(share, seed=11).limit(TRAINING_ROWS))
    scores, shares = word_scores(docs.join(sample, "doc_id"))
    rated = score_texts(docs, scores, decay(scores, shares) if scores else 1.0)
    return rated.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages")
