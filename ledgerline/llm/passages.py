"""Passages that documents share, found by chaining shared word runs.

Every document gives seeds: runs of ``SEED`` words, chosen so that any two texts
with ``SEED + WINDOW - 1`` equal words in a row share one. Each seed is matched
with the first document that has it, never with all others, so a passage in
many documents costs one match for each. Matches between two documents are
chained in the order of both, with a cost for gaps, and the texts around each
chain are aligned word by word. A passage counts when it has at least
``MIN_WORDS`` words and the runs of five words on both sides agree to 0.8.

The seeds of a passage may each stand first in some other document that has no
more than a line of it. So every run of ``MIN_WORDS`` words that may be shared
and is not yet known to be is then matched, as a whole, with the first document
that has it. These two share a passage for certain, so no equal run is missed
and phrases or lines that are merely common cost nothing. A passage with changed
words is missed if each of its seeds stands first elsewhere and no ``MIN_WORDS``
of its words in a row are equal.

Places are byte offsets into the UTF-8 text. Case is ignored. Rows with the
same ``doc_id`` are one document; rows without one are left as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import read, rows_per_batch, word_numbers
from ledgerline.session import materialize

SEED = 5
WINDOW = 20
MIN_WORDS = 50
SIMILARITY = 0.8
# Bytes around a chain that are aligned with it.
MARGIN = 2048
# Words that may be skipped between two equal runs while a text is followed, and the cost of a skipped byte in a chain.
SKIP = 6
GAP_COST = 0.05
# Words skipped on both sides, the least first.
_SKIPS = sorted(((a, b) for a in range(SKIP + 1) for b in range(SKIP + 1) if a + b), key=lambda s: (max(s), sum(s)))
_SKIP_A, _SKIP_B = np.array(_SKIPS).T
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\x0b\f\r")] = True

def words_and_places(body: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each word of a text, and where the words start and end."""
    space = np.concatenate([[True], _SPACE[np.frombuffer(body, np.uint8)], [True]])
    edge = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edge[::2], edge[1::2]
    return word_numbers(body.lower(), starts), starts, ends


def _over_window(values: np.ndarray, pick: np.ufunc, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - width + size], values[width - size:]) if size < width else values


def _seed_runs(words: np.ndarray) -> np.ndarray:
    """A number for every run of ``SEED`` words."""
    runs = np.zeros(len(words) - SEED + 1, np.uint64)
    for i in range(SEED):
        runs = (runs + words[i:i + len(runs)]) * _MIX
        runs ^= runs >> np.uint64(31)
    return runs


def seeds(body: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Number and place of the least run of words in every window of runs."""
    words, starts, _ = words_and_places(body)
    if len(words) < MIN_WORDS:
        return words[:0], starts[:0]
    runs = _seed_runs(words)
    # A run is least in some window if it equals the largest of the least runs around it.
    least = np.pad(_over_window(runs, np.minimum, WINDOW), WINDOW - 1)
    at = np.flatnonzero(_over_window(least, np.maximum, WINDOW) == runs)
    return runs[at], starts[at]


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [seeds((t.as_py() or "").encode("utf-8", "replace")) for t in batch.column(1)]
        rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([f[0] for f in found]).view(np.int64)), batch.column(0).take(pa.array(rows)),
             pa.array(np.concatenate([f[1] for f in found]).astype(np.int32))], ["seed", "doc", "place"])


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair of numbers, in which their order counts."""
    both = (left * _MIX ^ left >> np.uint64(29)) + right
    both = (both ^ both >> np.uint64(32)) * _MIX
    return both ^ both >> np.uint64(31)


def open_runs(body: bytes, shared: np.ndarray, known: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Number and place of the runs of ``MIN_WORDS`` words that other texts may have.

    All seeds in such a run are ``shared`` with some text. Runs inside the byte
    ranges ``known``, which an earlier text has word for word, are left out.
    """
    words, starts, ends = words_and_places(body)
    if len(words) < MIN_WORDS:
        return words[:0], starts[:0]
    held = np.isin(_over_window(_seed_runs(words), np.minimum, WINDOW), shared)
    maybe = _over_window(held, np.logical_and, MIN_WORDS - SEED - WINDOW + 2)
    for start, end in known:
        first, stop = np.searchsorted(starts, start), np.searchsorted(ends, end, "right")
        maybe[first:max(first, stop - MIN_WORDS + 1)] = False
    at = np.flatnonzero(maybe)
    return (_over_window(words, _joined, MIN_WORDS)[at] if len(at) else words[:0]), starts[at]


def _open_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, body, shared, known in zip(*batch.columns):
            runs, places = open_runs(body.as_py() or b"", shared.values.to_numpy().view(np.uint64),
                                     [(k["start"], k["end"]) for k in known.as_py() or []])
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array([doc.as_py()] * len(runs), pa.int64()),
                                              pa.array(places.astype(np.int32))], ["seed", "doc", "place"])


def chains(points: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Split matches (place here, place there) into chains that rise on both sides.

    The best chain that ends below a place there is kept in a Fenwick tree of
    maxima; a match joins it if that gains more than the skipped bytes cost.
    """
    points = sorted(set(points))
    rank = {y: i + 1 for i, y in enumerate(sorted({y for _, y in points}))}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(rank) + 1)
    gain, before, waiting = [], [], []
    for n, (x, y) in enumerate(points):
        while waiting and points[waiting[0]][0] < x:  # a chain rises here too: equal places wait
            m = waiting.pop(0)
            entry, i = (gain[m] + GAP_COST * sum(points[m]), m), rank[points[m][1]]
            while i < len(tree):
                tree[i] = max(tree[i], entry)
                i += i & -i
        best, i = (float("-inf"), -1), rank[y] - 1
        while i:
            best = max(best, tree[i])
            i -= i & -i
        joined = best[0] - GAP_COST * (x + y)
        gain.append(10 * SEED + max(0.0, joined))
        before.append(best[1] if joined > 0 else -1)
        waiting.append(n)
    out, used = [], set()
    for n in sorted(range(len(points)), key=lambda n: -gain[n]):
        chain = []
        while n >= 0 and n not in used:
            used.add(n)
            chain.append(points[n])
            n = before[n]
        if chain:
            out.append(chain[::-1])
    return out


def _follow(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int]]:
    """Equal runs (start here, start there, length) from the start of both, with a few skipped words between runs."""
    runs, i, j = [], 0, 0
    while True:
        size, step = 0, 64
        while True:
            a, b = x[i + size:i + size + step], y[j + size:j + size + step]
            n = min(len(a), len(b))
            apart = np.flatnonzero(a[:n] != b[:n])
            size += int(apart[0]) if len(apart) else n
            if len(apart) or n < step:
                break
            step *= 4
        if size:
            runs.append((i, j, size))
        i, j = i + size, j + size
        a, b = x[i:i + SKIP + SEED], y[j:j + SKIP + SEED]
        if min(len(a), len(b)) < SEED:
            return runs
        # Where SEED equal words start, by the words skipped here and there.
        same = a[:, None] == b
        starts = same[:len(a) - SEED + 1, :len(b) - SEED + 1]
        if not starts.any():
            return runs
        equal = np.zeros((SKIP + 1, SKIP + 1), bool)
        equal[:starts.shape[0], :starts.shape[1]] = starts
        for n in range(1, SEED):
            equal[:starts.shape[0], :starts.shape[1]] &= same[n:n + starts.shape[0], n:n + starts.shape[1]]
        found = equal[_SKIP_A, _SKIP_B]
        best = int(found.argmax())
        if not found[best]:
            return runs
        i, j = i + _SKIPS[best][0], j + _SKIPS[best][1]


def equal_runs(x: np.ndarray, y: np.ndarray, pairs: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Equal runs (start here, start there, length) around the chained words ``pairs``."""
    runs: list[tuple[int, int, int]] = []
    for i, j in pairs:
        if runs and (i < runs[-1][0] + runs[-1][2] or j < runs[-1][1] + runs[-1][2]):
            continue
        low_i, low_j = (runs[-1][0] + runs[-1][2], runs[-1][1] + runs[-1][2]) if runs else (0, 0)
        back = _follow(x[low_i:i][::-1], y[low_j:j][::-1])
        ahead = [(i + a, j + b, n) for a, b, n in _follow(x[i:], y[j:])]
        for a, b, n in [(i - a - n, j - b - n, n) for a, b, n in reversed(back)] + ahead:
            if runs and (runs[-1][0] + runs[-1][2], runs[-1][1] + runs[-1][2]) == (a, b):
                a, b, size = runs.pop()
                n += size
            runs.append((a, b, n))
    return runs


def shared_runs(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Passages (start, end here, start, end there) that the equal ``runs`` make up."""
    out, first, shared = [], None, 0
    for i, j, n in runs:
        own = max(0, n - SEED + 1)
        if first is not None:
            either = i + n - first[0] + j + n - first[1] - 2 * (SEED - 1) - shared - own
            if shared + own >= SIMILARITY * either:
                shared += own
                out[-1] = (*first[:1], i + n, first[1], j + n)
                continue
        first, shared = (i, j), own
        out.append((i, i + n, j, j + n))
    return [p for p in out if min(p[1] - p[0], p[3] - p[2]) >= MIN_WORDS]


def _aligned(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    """Passages around the points of each row; ``whole`` if a run of ``MIN_WORDS`` equal words starts at each point."""
    names = ["start", "end", "source_start", "source_end", "words"]
    for batch in batches:
        rows, found, equal = [], [], []
        points = batch.column(2)
        stops, places, theres = points.offsets.to_numpy(), *(points.values.field(name).to_numpy() for name in ("place", "there"))
        for row, values in enumerate(zip(*[batch.column(i) for i in range(3, 7)])):
            own, own_from, other, other_from = (v.as_py() for v in values)
            x, x_start, x_end = words_and_places(own)
            y, y_start, y_end = words_and_places(other)
            here = slice(stops[row], stops[row + 1])
            at = list(zip(np.searchsorted(x_start, places[here] - own_from).tolist(), np.searchsorted(y_start, theres[here] - other_from).tolist()))
            covered = np.zeros(len(x), bool)
            # A whole run may reach out of what its chain has covered, as in a word said over and over: last places first.
            late = [[p] for p in sorted(at, reverse=True)] if whole else []
            for chain, width in [(c, 1) for c in chains(at)] + [(c, MIN_WORDS) for c in late]:
                chain = [p for p in chain if not covered[p[0]:p[0] + width].all()]
                if not chain:
                    continue
                runs = equal_runs(x, y, chain)
                for a, b, c, d in shared_runs(runs):
                    covered[a:b] = True
                    rows.append(row)
                    found.append((int(x_start[a]) + own_from, int(x_end[b - 1]) + own_from,
                                  int(y_start[c]) + other_from, int(y_end[d - 1]) + other_from, b - a))
                    equal.append([{"start": int(x_start[i]) + own_from, "end": int(x_end[i + n - 1]) + own_from}
                                  for i, _, n in runs if a <= i < b and n >= MIN_WORDS])
        at = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at),
                                          *[pa.array([f[i] for f in found], pa.int64()) for i in range(5)],
                                          pa.array(equal, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                                         ["doc_id", "source_id", *names, "equal"])


def _first_places(found: DataFrame, name: str) -> DataFrame:
    """Where each seed that several documents have stands first."""
    # Written, so that joins with it start from two plain shuffles and a seed of very many documents can be split.
    first = (found.groupBy("seed").agg(F.min(F.struct("doc", "place")).alias("first"), F.max("doc").alias("last"))
                  .filter(F.col("last") > F.col("first.doc"))
                  .select("seed", F.col("first.doc").alias("source"), F.col("first.place").alias("there")))
    return materialize(first, name)


def _passages(matches: DataFrame, body: DataFrame, name: str, whole: bool = False) -> DataFrame:
    """Passages around the ``matches`` (``doc``, ``place``, ``source``, ``there``), with their long equal runs."""
    pairs = matches.groupBy("doc", "source").agg(
        F.collect_set(F.struct("place", "there")).alias("points"),
        *[f(c).alias(f"{c}_{n}") for c in ("place", "there") for n, f in (("first", F.min), ("last", F.max))])

    def around(rows: DataFrame, key: str, place: str, name: str) -> DataFrame:
        start = F.greatest(F.lit(0), F.col(f"{place}_first") - MARGIN)
        return (rows.join(body, F.col(key) == F.col("doc_id"))
                    .withColumn(name, F.substring("body", start + 1, F.col(f"{place}_last") + MARGIN - start))
                    .withColumn(f"{name}_from", start).drop("doc_id", "body"))

    texts = around(around(pairs, "doc", "place", "own"), "source", "there", "other")
    aligned = texts.select("doc", "source", "points", "own", "own_from", "other", "other_from").mapInArrow(
        partial(_aligned, whole=whole), "doc_id long, source_id long, start long, end long, source_start long, source_end long, words long, "
                  "equal array<struct<start: long, end: long>>")
    return materialize(aligned.distinct(), name)


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages of each document that an earlier one (by ``doc_id``) has too, and where it has them."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter(F.col("doc_id").isNotNull())
    body = docs.select("doc_id", F.encode("text", "UTF-8").alias("body"))
    row = "seed long, doc long, place int"
    found = materialize(docs.mapInArrow(_seed_rows, row), "seeds")
    held = found.join(_first_places(found, "first-places"), "seed")
    elsewhere = F.col("doc") != F.col("source")
    with rows_per_batch(docs.sparkSession, 100):
        passages = _passages(held.filter(elsewhere), body, "passages")
        shared = held.groupBy(F.col("doc").alias("doc_id")).agg(F.collect_set("seed").alias("shared"))
        known = passages.groupBy("doc_id").agg(F.flatten(F.collect_list("equal")).alias("known"))
        texts = body.join(shared.join(known, "doc_id", "left"), "doc_id").select("doc_id", "body", "shared", "known")
        runs = materialize(texts.mapInArrow(_open_rows, row), "runs")
        # The first and last of the runs that follow each other are enough; stretches of them start farther apart than this.
        near = [F.col("there") - F.col("place"), F.floor(F.col("place") / (2 * MIN_WORDS))]
        matches = (runs.join(_first_places(runs, "first-runs"), "seed").filter(elsewhere)
                       .groupBy("doc", "source", *near)
                       .agg(*[f(F.struct("place", "there")).alias(n) for n, f in (("first", F.min), ("last", F.max))])
                       .select("doc", "source", F.inline(F.array_distinct(F.array("first", "last")))))
        more = _passages(matches, body, "more-passages", whole=True)
    return passages.unionByName(more).drop("equal").distinct()


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the byte ranges ``spans``, which may overlap."""
    body, out, at = text.encode("utf-8", "replace"), [], 0
    for start, end in sorted(spans):
        out.append(body[at:max(at, start)])
        at = max(at, end)
    return b"".join([*out, body[at:]]).decode("utf-8", "replace")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every shared passage left in one document only; documents with nothing else go."""
    spans = shared_passages(docs).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_set(F.struct("start", "end")).alias("_spans"))
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept = [], []
            for old, found in zip(batch.column(text), batch.column(batch.num_columns - 1)):
                new = old.as_py()
                if found.is_valid:
                    new = cut(new, [(s["start"], s["end"]) for s in found.as_py()])
                texts.append(new)
                kept.append(not found.is_valid or bool(new.strip()))
            columns = [pa.array(texts, c.type) if i == text else c for i, c in enumerate(batch.columns[:-1])]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1]).filter(pa.array(kept, pa.bool_()))

    joined = docs.join(spans, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    out = joined.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Passages that documents share with earlier ones."""
    return shared_passages(read(spark, location, "documents"))
